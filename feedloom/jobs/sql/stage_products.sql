-- uses: products
SELECT shop_id, product_id, p ->> 'title' AS title, p ->> 'handle' AS handle, p ->> 'vendor' AS vendor,
    p ->> 'status' AS status, created_at, published_at, tags, media, publication_ids
FROM products
