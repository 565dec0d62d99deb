-- uses: inventory_feed, variant_cells
SELECT f.shop_id, id, coalesce(level_no, 1)::INT AS level_no, item_group_id, concat(p ->> 'title') AS parent_title,
    child_title, sku, price, sale_price, availability, inventory_item, fulfillment_service, inventory_management,
    coalesce(level_json, '[]') AS inventory_level
FROM (FROM variant_cells WHERE lead = 'inventory') v
LEFT JOIN products USING (shop_id, product_id)
LEFT JOIN inventory_levels USING (shop_id, variant_id)
JOIN inventory_feed f ON f.shop_id = v.shop_id AND f.id = concat(v.variant_id)
