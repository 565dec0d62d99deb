-- uses: requested_exports, owned_lines
WITH asked AS (
    SELECT shop_id, request_id, unnest(string_split(nullif(modules, ''), ',')) AS module FROM requested_exports
),
tallied AS (
    SELECT shop_id, if(reason IS NULL, kind, 'error') AS tally,
        MAP {
            'product_lines': 'products', 'metafield_lines': 'meta', 'inventory_lines': 'inventory_item',
            'collection_lines': 'collections', 'translation_lines': 'translations'
        }[source_table] AS module
    FROM owned_lines
)
SELECT shop_id, request_id, module, count(tally) AS line_count,
    count(*) FILTER (tally = 'Product') AS product_count, count(*) FILTER (tally = 'ProductVariant') AS variant_count,
    count(*) FILTER (tally NOT IN ('Product', 'ProductVariant', 'skipped', 'unknown', 'error')) AS other_count,
    count(*) FILTER (tally = 'skipped') AS skipped_count, count(*) FILTER (tally = 'unknown') AS warning_count,
    count(*) FILTER (tally = 'error') AS error_count
FROM asked LEFT JOIN tallied USING (shop_id, module) GROUP BY ALL
