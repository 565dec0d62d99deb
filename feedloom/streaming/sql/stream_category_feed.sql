-- uses: variants, last_nodes
SELECT shop_id, variant_id, product_id, v ->> 'sku' AS sku, node_id,
    try_cast(regexp_extract(node.id, @gid, 2) AS BIGINT) AS category_id, node.fullName AS category
FROM variants JOIN last_nodes USING (shop_id, variant_id)
