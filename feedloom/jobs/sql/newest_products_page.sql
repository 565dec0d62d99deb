-- uses: products
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, product_id DESC, shop_id DESC) AS place,
    shop_id, product_id, p ->> 'title' AS parent_title, p ->> 'vendor' AS brand, created_at
FROM products WHERE (p ->> 'status') = 'ACTIVE' QUALIFY place BETWEEN 21 AND 270
