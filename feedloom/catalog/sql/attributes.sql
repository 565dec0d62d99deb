-- Every metafield of a product or variant, with its plain and its namespaced column name.
-- uses: sound_lines
SELECT shop_id, file_id, line_no, product_id, variant_id,
    if(variant_id IS NULL, 'product', 'variant') AS owner_type, coalesce(variant_id, product_id) AS owner_id,
    j ->> 'key' AS key, j ->> 'value' AS value, j ->> 'namespace' AS namespace,
    coalesce(j ->> 'description', '') AS description,
    if(variant_id IS NULL, 'parent_meta_', 'variant_meta_') AS prefix,
    replace(translate(key, @ascii_case), '-', '_') AS plain_key,
    regexp_replace(concat(prefix, plain_key), @forbidden) AS column_name,
    regexp_replace(concat(prefix, namespace, '_', plain_key), @forbidden) AS namespaced_name
FROM sound_lines WHERE source_table = 'metafield_lines' AND kind = 'Metafield'
