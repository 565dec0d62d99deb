-- uses: products, variants
SELECT shop_id, concat(variant_id) AS id, concat(product_id) AS item_group_id,
    coalesce(v ->> 'handle', p ->> 'handle', '') AS handle,
    coalesce(v ->> 'status', p ->> 'status', '') AS status,
    coalesce(v ->> 'position', p ->> 'position', '') AS position,
    coalesce(v ->> 'taxCode', p ->> 'taxCode', '') AS tax_code,
    coalesce(v ->> 'legacyResourceId', p ->> 'legacyResourceId', '') AS legacy_resource_id,
    coalesce(v ->> 'createdAt', p ->> 'createdAt', '') AS merged_created_at,
    concat(p ->> 'createdAt') AS parent_created_at, '' AS unknown_field
FROM products LEFT JOIN variants USING (shop_id, product_id)
