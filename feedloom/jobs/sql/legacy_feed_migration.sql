-- uses: legacy_v4_feed, product_feed
WITH old_rows AS (
    SELECT * EXCLUDE (product_id, fulfillment_service, inventory_management)
        REPLACE (replace(additional_image_link, '@@@', ',') AS additional_image_link)
    FROM legacy_v4_feed
),
old_cells AS (FROM old_rows UNPIVOT (old_value FOR column_name IN (COLUMNS(* EXCLUDE (shop_id, item_group_id, id))))),
new_cells AS (
    FROM product_feed UNPIVOT (new_value FOR column_name IN (COLUMNS(* EXCLUDE (shop_id, item_group_id, id))))
)
SELECT shop_id, item_group_id, id, column_name,
    CASE '' WHEN new_value THEN 'emptied' WHEN old_value THEN 'filled' ELSE 'changed' END AS difference,
    old_value, new_value
FROM old_cells JOIN new_cells USING (shop_id, item_group_id, id, column_name) WHERE old_value != new_value
UNION ALL
SELECT shop_id, item_group_id, id, '', 'only_old', NULL, NULL
FROM old_rows ANTI JOIN product_feed USING (shop_id, item_group_id, id)
UNION ALL
SELECT shop_id, item_group_id, id, '', 'only_new', NULL, NULL
FROM product_feed ANTI JOIN old_rows USING (shop_id, item_group_id, id)
