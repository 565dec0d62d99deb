-- uses: metafield_lists
WITH lines AS (FROM sound_lines WHERE source_table = 'metafield_lines'),
owners AS (
    FROM (SELECT DISTINCT shop_id, product_id FROM lines WHERE kind = 'Product')
    LEFT JOIN (
        SELECT shop_id, variant_id, first(product_id ORDER BY file_id, line_no) AS product_id
        FROM lines WHERE kind = 'ProductVariant' GROUP BY 1, 2
    ) USING (shop_id, product_id)
)
SELECT o.shop_id, concat(variant_id) AS id, concat(product_id) AS item_group_id, coalesce(p.meta, '[]') AS product_meta,
    if(variant_id IS NULL, '', coalesce(v.meta, '[]')) AS variant_meta
FROM owners o
LEFT JOIN metafield_lists p ON p.shop_id = o.shop_id AND p.owner_type = 'product' AND p.owner_id = product_id
LEFT JOIN metafield_lists v ON v.shop_id = o.shop_id AND v.owner_type = 'variant' AND v.owner_id = variant_id
