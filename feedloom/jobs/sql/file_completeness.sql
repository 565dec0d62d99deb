WITH lines AS (
    SELECT shop_id, 'products' AS data_type, file_id, line_no FROM product_lines
    UNION SELECT shop_id, 'meta', file_id, line_no FROM metafield_lines
    UNION SELECT shop_id, 'inventory_item', file_id, line_no FROM inventory_lines
    UNION SELECT shop_id, 'collections', file_id, line_no FROM collection_lines
    UNION SELECT shop_id, 'translations', file_id, line_no FROM translation_lines
    UNION SELECT shop_id, 'prices', file_id, line_no FROM price_lines
),
found AS (SELECT shop_id, data_type, file_id, count(*) AS n FROM lines GROUP BY ALL),
polled AS (
    SELECT shop_id, data_type, file_id, bool_or(status = 'COMPLETED') AS completed,
        first(object_count ORDER BY polled_at) FILTER (status = 'COMPLETED') AS lines_reported
    FROM export_polls GROUP BY ALL
)
SELECT shop_id, data_type, file_id, coalesce(n, 0) AS lines_found, lines_reported,
    CASE
        WHEN completed IS NOT TRUE THEN 'not_completed'
        WHEN lines_found = 0 THEN 'missing'
        WHEN lines_reported IS NULL THEN 'unreported'
        ELSE ['short', 'complete', 'long'][sign(lines_found - lines_reported) + 2]
    END AS verdict
FROM found FULL JOIN polled USING (shop_id, data_type, file_id)
