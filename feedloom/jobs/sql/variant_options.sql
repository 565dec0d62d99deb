-- uses: variant_cells
SELECT shop_id, variant_id, color, size, material, variant_names FROM variant_cells WHERE lead = 'products'
