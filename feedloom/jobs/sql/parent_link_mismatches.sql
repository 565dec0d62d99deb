-- uses: sound_lines
SELECT source_table, shop_id, file_id, line_no,
    if(kind IN ('ProductVariant', 'Publication') OR variant_id IS NULL, 'product', 'productvariant') AS owner_type,
    if(owner_type = 'product', product_id, variant_id) AS owner_id, named_type, named_id
FROM sound_lines
WHERE (source_table IN ('product_lines', 'metafield_lines') AND kind != 'Product' OR kind = 'InventoryLevel')
    AND (named_type != owner_type OR named_id != owner_id)
