-- uses: variant_cells
SELECT shop_id, variant_id, weight, weight_unit, shipping_weight, requires_shipping, taxable
FROM variant_cells WHERE lead = 'products'
