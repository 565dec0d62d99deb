-- Each variant's category node with the highest id.
SELECT shop_id, try_cast(regexp_extract(variant_gid, @gid, 2) AS BIGINT) AS variant_id, node_id,
    product.productCategory.productTaxonomyNode AS node
FROM category_nodes WHERE variant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop_id, variant_id ORDER BY node_id DESC) = 1
