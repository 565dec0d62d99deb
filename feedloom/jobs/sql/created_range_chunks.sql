-- uses: counted_products
WITH starts AS (
    SELECT shop_id,
        unnest(range(coalesce(created_at, '2006-01-01'), TIMESTAMP '2024-04-01', INTERVAL 90 DAY)) AS range_start
    FROM shops
),
chunks AS (
    SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY range_start)::INT AS chunk_no, range_start,
        least(range_start + INTERVAL 90 DAY, TIMESTAMP '2024-04-01') AS range_end
    FROM starts
)
SELECT c.*, count(product_id) AS product_count, coalesce(sum(variants), 0)::BIGINT AS variant_count
FROM chunks c LEFT JOIN counted_products p
    ON p.shop_id = c.shop_id AND published_at IS NOT NULL AND created_at >= range_start AND created_at < range_end
GROUP BY ALL
