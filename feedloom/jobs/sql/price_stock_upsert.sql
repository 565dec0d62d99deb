-- uses: listings
WITH loads AS (SELECT *, pull_no = min(pull_no) OVER (PARTITION BY shop_id) AS is_full FROM listings)
SELECT shop_id, variant_id, last(product_id ORDER BY fetch_id) FILTER (is_full) AS product_id,
    last(v.title ORDER BY fetch_id) FILTER (is_full) AS title, last(v.sku ORDER BY fetch_id) FILTER (is_full) AS sku,
    last(v.price ORDER BY pull_no, fetch_id) AS price,
    last(v.compare_at_price ORDER BY pull_no, fetch_id) AS compare_at_price,
    last(v.inventory_quantity ORDER BY pull_no, fetch_id) AS inventory_quantity, max(pull_no) AS last_pull_no
FROM loads WHERE variant_id IS NOT NULL GROUP BY 1, 2
