-- uses: product_attributes, variant_cells
SELECT shop_id, concat(variant_id) AS id, concat(p.product_id) AS item_group_id,
    parent_title, description, brand, product_type, tags, published_status, additional_image_link, publications,
    concat(p.product_id) AS product_id, concat(child_title) AS child_title, concat(gtin) AS gtin,
    concat(requires_shipping) AS requires_shipping, concat(taxable) AS taxable, concat(weight) AS weight,
    concat(weight_unit) AS weight_unit, concat(price) AS price, concat(inventory_item_id) AS inventory_item_id,
    concat(inventory_quantity) AS inventory_quantity, '' AS inventory_management,
    concat(inventory_policy) AS inventory_policy, '' AS fulfillment_service, concat(sku) AS sku,
    concat(link) AS link, concat(sale_price) AS sale_price, concat(availability) AS availability,
    concat(shipping_weight) AS shipping_weight, coalesce(v.image_link, p.image_link) AS image_link,
    concat(color) AS color, concat(size) AS size, concat(material) AS material,
    concat(additional_variant_image_link) AS additional_variant_image_link, concat(variant_names) AS variant_names,
    concat(presentment_prices) AS presentment_prices
FROM product_attributes p LEFT JOIN (FROM variant_cells WHERE lead = 'products') v USING (shop_id, product_id)
