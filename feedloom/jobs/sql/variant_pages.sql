-- uses: variants
SELECT shop_id, page_no, lag(max(variant_id), 1, 0) OVER (PARTITION BY shop_id ORDER BY page_no) AS after_id,
    min(variant_id) AS first_id, max(variant_id) AS last_id, count(*) AS variant_count,
    count(DISTINCT product_id) AS product_count
FROM (SELECT *, (row_number() OVER (PARTITION BY shop_id ORDER BY variant_id) + 49) // 50 AS page_no FROM variants)
GROUP BY 1, 2
