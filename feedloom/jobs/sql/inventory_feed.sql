-- uses: inventory_levels
WITH folded AS (
    SELECT shop_id, variant_id, string_agg(level_json, ',' ORDER BY level_no) AS levels,
        count(*) = 1 AND bool_and(service.handle = 'THIRD_PARTY' AND NOT service.permitsSkuSharing) AS outsourced
    FROM inventory_levels GROUP BY ALL
)
SELECT shop_id, concat(variant_id) AS id, concat(product_id) AS item_group_id,
    json_object(
        'id', item_id, 'sku', item ->> 'sku', 'cost', item ->> '$.unitCost.amount',
        'currency', item ->> '$.unitCost.currencyCode'
    )::VARCHAR AS inventory_item,
    if(outsourced, 'THIRD_PARTY', 'manual') AS fulfillment_service,
    if((item ->> 'tracked') = 'true', if(outsourced, 'THIRD_PARTY', 'platform'), '') AS inventory_management,
    '[' || coalesce(levels, '[]') || ']' AS inventory_level
FROM inventory_items LEFT JOIN folded USING (shop_id, variant_id)
