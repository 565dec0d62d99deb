-- uses: products, variants
SELECT *, (SELECT count(*) FROM variants v WHERE v.shop_id = p.shop_id AND v.product_id = p.product_id) AS variants
FROM products p
