-- uses: owned_lines
SELECT shop_id, 'products' AS module, count(*) FILTER (kind = 'Product') AS product_count,
    count(*) FILTER (kind = 'ProductVariant' AND reason IS NULL) AS variant_count,
    count(*) FILTER (kind = 'unknown') AS warning_count, count(reason) AS error_count
FROM owned_lines WHERE source_table = 'product_lines' GROUP BY 1
UNION ALL
SELECT shop_id, 'categories', 0, count(DISTINCT node_id) FILTER (regexp_matches(variant_gid, @gid)) AS sound, 0,
    count(DISTINCT node_id) - sound
FROM category_nodes GROUP BY 1
