-- uses: variants, inventory_levels
WITH totals AS (
    SELECT shop_id, variant_id, count(stock) AS levels, sum(stock)::BIGINT AS level_total
    FROM inventory_items LEFT JOIN inventory_levels USING (shop_id, variant_id) GROUP BY ALL
)
SELECT shop_id, variant_id, (v ->> 'inventoryQuantity')::BIGINT AS exported_quantity,
    coalesce(levels, 0) AS level_count,
    level_total,
    CASE
        WHEN levels IS NULL THEN 'only_products'
        WHEN v IS NULL THEN 'only_inventory'
        WHEN levels = 0 THEN 'no_levels'
        ELSE if(level_total = coalesce(exported_quantity, 0), 'equal', 'different')
    END AS verdict
FROM variants FULL JOIN totals USING (shop_id, variant_id)
