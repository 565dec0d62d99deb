-- uses: listings
FROM listings QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY shop_id, product_id)
