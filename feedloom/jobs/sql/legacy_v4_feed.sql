-- uses: latest_listings, storefronts
WITH prepared AS (
    SELECT l.*, products_url, v.price != '' AND v.compare_at_price != '' AS on_sale,
        MAP {1: v.option1, 2: v.option2, 3: v.option3} AS chosen,
        [{'name': translate(o.name, @ascii_case), 'value': chosen[o.position]} FOR o IN options]
            AS named
    FROM latest_listings l LEFT JOIN storefronts USING (shop_id)
)
SELECT shop_id, concat(COLUMNS(* EXCLUDE shop_id)) FROM (
    SELECT shop_id, product_id AS item_group_id, title AS parent_title, body_html AS description, vendor AS brand,
        product_type, products_url || concat(handle) || '?variant=' || v.id AS link, tags, v.id,
        product_id, v.title AS child_title,
        if(on_sale, v.compare_at_price, v.price) AS price, if(on_sale, v.price, '') AS sale_price, v.sku,
        v.fulfillment_service, if(v.id IS NULL, NULL, v.requires_shipping IS TRUE) AS requires_shipping,
        if(v.id IS NULL, NULL, v.taxable IS TRUE) AS taxable, v.barcode AS gtin, v.inventory_quantity,
        v.inventory_management, v.inventory_policy,
        CASE
            WHEN v.inventory_management != '' AND coalesce(v.inventory_quantity, 0) < 1
                AND lower(v.inventory_policy) = 'deny' THEN 'out of stock'
            WHEN v.id IS NOT NULL THEN 'in stock'
        END AS availability,
        concat_ws(' ', v.weight, nullif(v.weight_unit, '')) AS shipping_weight,
        [i.src FOR i IN images IF i.src != '' AND (i.id = v.image_id OR variant_id IN i.variant_ids)][1] AS image_link,
        array_to_string([i.src FOR i IN images IF i.src != ''], '@@@') AS additional_image_link,
        if(published_at IS NULL, 'unpublished', 'published') AS published_status,
        [o.value FOR o IN named IF o.name = 'color'][-1] AS color,
        [o.value FOR o IN named IF o.name = 'size'][-1] AS size,
        [o.value FOR o IN named IF o.name = 'material'][-1] AS material
    FROM prepared
)
