-- uses: latest_listings
SELECT shop_id, concat(COLUMNS(* EXCLUDE shop_id)) FROM (
    SELECT shop_id, product_id AS item_group_id, title AS parent_title, body_html AS description, vendor AS brand,
        product_type, handle, published_scope, tags, v.id, product_id,
        v.title AS child_title, v.price, v.sku, v.position, v.grams, v.inventory_policy, v.compare_at_price,
        v.fulfillment_service, v.inventory_management, v.option1, v.option2, v.option3, v.requires_shipping,
        v.taxable, v.barcode AS gtin, v.inventory_quantity, v.old_inventory_quantity, v.weight, v.weight_unit,
        [i.src FOR i IN images IF i.src != '' AND variant_id IN i.variant_ids][1] AS image_link,
        array_to_string([i.src FOR i IN images IF i.src != ''], '@@@') AS additional_image_link
    FROM latest_listings
)
