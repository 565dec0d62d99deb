-- uses: variants, last_nodes
WITH levels AS (
    SELECT shop_id, product_id, string_split(nullif(node.fullName, ''), ' > ') AS names,
        unnest(coalesce(generate_series(1, len(names)), [0])) AS depth
    FROM variants LEFT JOIN last_nodes USING (shop_id, variant_id)
)
SELECT depth::INT AS depth, concat(array_to_string(names[:depth], ' > ')) AS category_path, count(*) AS variant_count,
    count(DISTINCT (shop_id, product_id)) AS product_count, count(DISTINCT shop_id) AS shop_count
FROM levels GROUP BY 1, 2
