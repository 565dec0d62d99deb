-- uses: variant_cells
SELECT shop_id, variant_id, availability, inventory_quantity, inventory_policy, inventory_item_id
FROM variant_cells WHERE lead = 'products'
