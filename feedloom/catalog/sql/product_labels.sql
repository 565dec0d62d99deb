-- The top-level category of each product's lowest categorised variant.
-- uses: variants, last_nodes
SELECT shop_id, product_id, arg_min(string_split(node.fullName, ' > ')[1], variant_id) AS label
FROM variants JOIN last_nodes USING (shop_id, variant_id) WHERE node.fullName != '' GROUP BY ALL
