-- uses: products, variants, listings, stream_current_products
WITH exported AS (SELECT *, (p ->> 'updatedAt')::TIMESTAMP AS exported_at FROM products),
pulled AS (
    SELECT shop_id, product_id, fetch_id FROM stream_current_products LEFT JOIN exported USING (shop_id, product_id)
    WHERE exported_at IS NULL OR exported_at < updated_at
)
SELECT shop_id, product_id, coalesce(variant_id, 0) AS variant_id, 'bulk' AS source,
    'gid://platform/Product/' || product_id AS parent_admin_graphql_api_id, p ->> 'title' AS parent_title,
    p ->> 'vendor' AS brand, translate(p ->> 'status', @ascii_case) AS status, created_at AS parent_created_at,
    exported_at AS parent_updated_at, v ->> 'title' AS child_title, v ->> 'barcode' AS gtin, v ->> 'sku' AS sku,
    v ->> 'price' AS price, v ->> 'compareAtPrice' AS compare_at_price,
    (v ->> 'inventoryQuantity')::BIGINT AS inventory_quantity,
    translate(v ->> 'inventoryPolicy', @ascii_case) AS inventory_policy,
    if(v IS NULL, NULL, if((v ->> '$.inventoryItem.tracked') = 'true', 'platform', '')) AS inventory_management
FROM (FROM exported ANTI JOIN pulled USING (shop_id, product_id)) LEFT JOIN variants USING (shop_id, product_id)
UNION ALL
SELECT shop_id, product_id, coalesce(variant_id, 0), 'paged', 'gid://platform/Product/' || product_id, title, vendor,
    translate(status, @ascii_case), created_at, updated_at, v.title, v.barcode, v.sku, v.price, v.compare_at_price,
    v.inventory_quantity, translate(v.inventory_policy, @ascii_case),
    if(variant_id IS NULL, NULL, concat(nullif(translate(v.inventory_management, @ascii_case), 'not_managed')))
FROM listings WHERE fetch_id IN (SELECT fetch_id FROM pulled)
