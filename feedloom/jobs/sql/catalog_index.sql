-- uses: products, variants
SELECT shop_id, product_id, row_number() OVER in_shop AS place, lag(product_id, 1, 0) OVER in_shop AS previous_id,
    p ->> 'title' AS title, coalesce(n, 0) AS variant_count
FROM products
LEFT JOIN (SELECT shop_id, product_id, count(*) AS n FROM variants GROUP BY ALL) USING (shop_id, product_id)
WINDOW in_shop AS (PARTITION BY shop_id ORDER BY product_id)
