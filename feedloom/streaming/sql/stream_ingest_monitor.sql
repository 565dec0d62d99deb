-- uses: routed_lines
SELECT shop_id, date_trunc('hour', received_at) AS hour_start, count(*) AS line_count,
    sum(line_bytes)::BIGINT AS byte_count, count(broken) AS broken_count,
    count(*) FILTER (kind = 'Product') AS product_count
FROM routed_lines WHERE source_table = 'product_lines' GROUP BY ALL
