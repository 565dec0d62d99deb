-- uses: products, variants
WITH RECURSIVE codes AS (
    SELECT DISTINCT [product_id, shop_id] AS listing, ltrim(v ->> 'barcode', '0') AS code
    FROM variants WHERE (v ->> 'barcode') SIMILAR TO '[0-9]{8}|[0-9]{12,14}' AND code != ''
),
links AS (SELECT DISTINCT a.listing AS here, b.listing AS there FROM codes a JOIN codes b USING (code)),
reach(origin, here) AS (
    SELECT [product_id, shop_id], [product_id, shop_id] FROM products
    UNION SELECT origin, there FROM reach JOIN links USING (here)
)
SELECT origin[2] AS shop_id, origin[1] AS product_id, min(here)[2] AS group_shop_id, min(here)[1] AS group_product_id,
    count(*) AS group_size, count(DISTINCT here[2]) AS shop_count
FROM reach GROUP BY origin
