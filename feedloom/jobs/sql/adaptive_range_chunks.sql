-- uses: products
WITH RECURSIVE ranges(shop_id, low, high, depth, seconds) AS (
    SELECT shop_id, min(second), max(second) + 1, 0, list(second)
    FROM (SELECT shop_id, epoch(created_at)::BIGINT AS second FROM products WHERE created_at IS NOT NULL) GROUP BY 1
    UNION ALL
    SELECT shop_id, half[1], half[2], depth + 1, [s FOR s IN seconds IF s >= half[1] AND s < half[2]]
    FROM (
        SELECT *, unnest([[low, low + (high - low) // 2], [low + (high - low) // 2, high]]) AS half
        FROM ranges WHERE len(seconds) > 10 AND high - low > 1
    )
)
SELECT shop_id, make_timestamp(low * 1000000) AS range_start, make_timestamp(high * 1000000) AS range_end, depth,
    len(seconds) AS product_count, len(seconds) > 10 AS oversized
FROM ranges WHERE len(seconds) > 0 AND (len(seconds) <= 10 OR high - low = 1)
