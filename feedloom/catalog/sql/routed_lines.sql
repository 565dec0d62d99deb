-- Every line of the five exports once, with its kind or the reason why it is broken.
WITH delivered AS (
    SELECT 'product_lines' AS source_table, * FROM product_lines
    UNION SELECT 'metafield_lines', * FROM metafield_lines
    UNION SELECT 'inventory_lines', * FROM inventory_lines
    UNION SELECT 'collection_lines', * FROM collection_lines
    UNION SELECT 'translation_lines', * FROM translation_lines
),
formats(source_table, max_bytes, kinds) AS (VALUES
    ('product_lines', 1310700, ['Product', 'ProductVariant', 'MediaImage', 'Publication', 'PresentmentPrice']),
    ('metafield_lines', 5250000, ['Product', 'ProductVariant', 'Metafield']),
    ('inventory_lines', 250000, ['ProductVariant', 'InventoryLevel']),
    ('collection_lines', 1310700, ['Collection', 'Product', 'Metafield']),
    ('translation_lines', 1310700, ['Product'])
),
parsed AS (
    SELECT *, strlen(line_text) AS line_bytes,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS j
    FROM delivered JOIN formats USING (source_table)
),
gids AS (
    SELECT *, nullif(j ->> 'id', '') AS own,
        if(source_table = 'product_lines', nullif(j ->> '$.publication.id', ''), NULL) AS channel,
        if(source_table = 'product_lines', nullif(j ->> '__parentId', ''), NULL) AS parent,
        lower(regexp_extract(coalesce(own, channel, parent), @gid, 1)) AS gid_type,
        CASE
            WHEN line_bytes > max_bytes THEN 'too_long'
            WHEN j IS NULL THEN 'bad_json'
            WHEN gid_type = '' THEN 'bad_gid'
            WHEN gid_type IS NULL AND source_table = 'product_lines' THEN 'no_id'
        END AS broken
    FROM parsed
)
SELECT source_table, shop_id, file_id, line_no, received_at, line_text, line_bytes, j, broken,
    CASE
        WHEN broken IS NOT NULL THEN NULL
        WHEN own IS NOT NULL THEN coalesce(list_filter(kinds, lambda k: lower(k) = gid_type)[1], 'unknown')
        WHEN channel IS NOT NULL THEN 'Publication'
        WHEN gid_type = 'productvariant' THEN 'PresentmentPrice'
        ELSE 'skipped'
    END AS kind,
    try_cast(regexp_extract(
        CASE kind WHEN 'Publication' THEN channel WHEN 'PresentmentPrice' THEN NULL ELSE own END, @gid, 2
    ) AS BIGINT) AS record_id,
    nullif(lower(regexp_extract(j ->> '__parentId', @gid, 1)), '') AS named_type,
    try_cast(regexp_extract(j ->> '__parentId', @gid, 2) AS BIGINT) AS named_id
FROM gids
