-- Every line with the product and variant that are open at its place, and with orphans marked.
-- uses: routed_lines
WITH nearest AS (
    SELECT *,
        max(if(kind = 'Product', [line_no, record_id], NULL)) OVER so_far AS product,
        max(if(kind = 'ProductVariant', [line_no, record_id], NULL)) OVER so_far AS any_variant
    FROM routed_lines
    WINDOW so_far AS (PARTITION BY source_table, shop_id, file_id ORDER BY line_no)
),
opened AS (
    SELECT *, if(source_table = 'inventory_lines' OR any_variant[1] > product[1], any_variant, NULL) AS variant
    FROM nearest
)
SELECT * EXCLUDE (product, variant, any_variant),
    product[1] AS product_line, product[2] AS product_id, variant[1] AS variant_line, variant[2] AS variant_id,
    CASE
        WHEN broken IS NOT NULL THEN broken
        WHEN kind IN ('unknown', 'skipped', 'Collection') THEN NULL
        WHEN source_table = 'collection_lines' THEN if(EXISTS (
            FROM routed_lines c WHERE c.kind = 'Collection' AND c.shop_id = o.shop_id AND c.record_id = o.named_id
        ), NULL, 'orphan')
        WHEN source_table = 'inventory_lines' OR kind = 'PresentmentPrice' THEN if(variant IS NULL, 'orphan', NULL)
        WHEN product IS NULL THEN 'orphan'
    END AS reason
FROM opened o
