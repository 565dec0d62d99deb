-- The first line of each variant in the inventory export.
-- uses: sound_lines
SELECT shop_id, variant_id, file_id, variant_line, j -> 'inventoryItem' AS item,
    try_cast(regexp_extract(j ->> '$.product.id', @gid, 2) AS BIGINT) AS product_id,
    coalesce(try_cast(regexp_extract(item ->> 'id', @gid, 2) AS BIGINT), 0) AS item_id
FROM sound_lines WHERE source_table = 'inventory_lines' AND kind = 'ProductVariant'
QUALIFY row_number() OVER (PARTITION BY shop_id, variant_id ORDER BY file_id, line_no) = 1
