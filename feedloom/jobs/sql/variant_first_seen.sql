-- uses: listings
SELECT shop_id, variant_id, product_id, pull_no, fetched_at AS first_fetched_at, v.sku, v.price
FROM listings WHERE variant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop_id, variant_id ORDER BY fetch_id) = 1
