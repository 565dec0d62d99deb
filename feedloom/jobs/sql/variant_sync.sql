-- uses: listings
WITH listed AS (
    SELECT shop_id, variant_id, pull_no,
        json_array(product_id, v.title, v.sku, v.barcode, v.price, v.compare_at_price, v.inventory_quantity) AS state
    FROM listings WHERE variant_id IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY shop_id, variant_id, pull_no)
),
steps AS (SELECT *, lag(state) OVER (PARTITION BY shop_id, variant_id ORDER BY pull_no) AS earlier FROM listed)
SELECT shop_id, pull_no, count(*) FILTER (earlier IS NULL) AS inserted, count(*) FILTER (earlier != state) AS updated,
    count(*) FILTER (earlier = state) AS unchanged
FROM steps GROUP BY ALL
