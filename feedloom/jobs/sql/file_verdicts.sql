-- uses: owned_lines
WITH judged AS (
    SELECT *, broken IS NOT NULL OR reason = 'orphan' AND kind != 'PresentmentPrice'
        AND source_table IN ('product_lines', 'metafield_lines') AS is_fault
    FROM owned_lines
)
SELECT source_table, shop_id, file_id, count(*) AS line_count, count(*) FILTER (is_fault) AS fault_count,
    fault_count = 0 AS accepted, min(line_no) FILTER (is_fault) AS first_fault_line,
    arg_min(reason, line_no) FILTER (is_fault) AS first_reason
FROM judged GROUP BY 1, 2, 3
