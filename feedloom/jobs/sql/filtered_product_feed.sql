-- uses: product_feed, filtered_products
FROM product_feed f SEMI JOIN filtered_products p ON p.shop_id = f.shop_id AND concat(p.product_id) = f.item_group_id
