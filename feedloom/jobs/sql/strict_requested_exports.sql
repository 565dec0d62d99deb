-- uses: requested_exports, file_verdicts
WITH files AS (
    SELECT *, MAP {
        'product_lines': 'products', 'metafield_lines': 'meta', 'inventory_lines': 'inventory_item',
        'collection_lines': 'collections', 'translation_lines': 'translations'
    }[source_table] AS module
    FROM file_verdicts
),
judged AS (
    SELECT r.shop_id, request_id, modules, row_count AS feed_rows, count(file_id) AS file_count,
        count(*) FILTER (NOT accepted) AS refused_files,
        first({'module': module, 'file_id': file_id, 'line_no': first_fault_line, 'reason': first_reason}
            ORDER BY list_position(string_split(modules, ','), module), file_id) FILTER (NOT accepted) AS fault
    FROM requested_exports r
    LEFT JOIN files f ON f.shop_id = r.shop_id AND list_contains(string_split(modules, ','), module)
    GROUP BY 1, 2, 3, 4
)
SELECT shop_id, request_id, modules, if(refused_files = 0, 'exported', 'aborted') AS outcome, file_count, refused_files,
    if(refused_files = 0, feed_rows, NULL) AS row_count, fault.module AS fault_module, fault.file_id AS fault_file_id,
    fault.line_no AS fault_line_no, fault.reason AS fault_reason
FROM judged
