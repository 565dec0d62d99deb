-- uses: variant_cells
SELECT shop_id, variant_id, price, sale_price, price_without_override FROM variant_cells WHERE lead = 'products'
