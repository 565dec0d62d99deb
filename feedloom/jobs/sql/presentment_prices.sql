-- uses: variant_cells
SELECT shop_id, variant_id, presentment_prices FROM variant_cells WHERE lead = 'products'
