-- uses: inventory_feed, variant_cells, product_attributes, collection_feed, metafield_lists
SELECT f.shop_id, id, f.item_group_id, concat(parent_title) AS parent_title, concat(description) AS description,
    concat(brand) AS brand, concat(product_type) AS product_type, concat(tags) AS tags,
    coalesce(published_status, 'unpublished') AS published_status,
    concat(additional_image_link) AS additional_image_link, concat(publications) AS publications,
    f.item_group_id AS product_id, child_title, gtin, requires_shipping, taxable, weight, weight_unit, price,
    inventory_item_id, inventory_quantity, inventory_management, inventory_policy, fulfillment_service, sku, link,
    sale_price, availability, shipping_weight, v.image_link, color, size, material, additional_variant_image_link,
    variant_names, presentment_prices, concat(COLUMNS('_collections_')), inventory_item, inventory_level,
    coalesce(pm.meta, '[]') AS product_meta, coalesce(vm.meta, '[]') AS variant_meta
FROM (FROM variant_cells WHERE lead = 'inventory') v
LEFT JOIN product_attributes USING (shop_id, product_id)
JOIN inventory_feed f ON f.shop_id = v.shop_id AND f.id = concat(v.variant_id)
LEFT JOIN collection_feed c ON c.shop_id = f.shop_id AND c.item_group_id = f.item_group_id
LEFT JOIN metafield_lists pm ON pm.shop_id = f.shop_id AND pm.owner_type = 'product' AND pm.owner_id = v.product_id
LEFT JOIN metafield_lists vm ON vm.shop_id = f.shop_id AND vm.owner_type = 'variant' AND vm.owner_id = v.variant_id
