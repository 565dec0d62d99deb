-- uses: routed_lines
WITH RECURSIVE records AS (FROM routed_lines WHERE kind NOT IN ('unknown', 'skipped')),
nodes AS (
    SELECT source_table, shop_id, kind, file_id, line_no, NULL::VARCHAR AS field_path, j AS node FROM records
    UNION ALL
    SELECT source_table, shop_id, kind, file_id, line_no,
        if(child.key IS NULL, field_path || '[]', concat_ws('.', field_path, child.key)), child.value
    FROM (
        SELECT * EXCLUDE (node), unnest(CASE json_type(node)
            WHEN 'OBJECT' THEN map_entries(node::MAP(VARCHAR, JSON))
            WHEN 'ARRAY' THEN [{'key': NULL::VARCHAR, 'value': item} FOR item IN node::JSON[]] END) AS child
        FROM nodes
    )
),
counts AS (
    SELECT source_table, shop_id, kind, field_path, count(DISTINCT (file_id, line_no)) AS lines,
        count(*) FILTER (json_type(node) = 'VARCHAR') AS texts, count(*) FILTER (json_type(node) = 'BOOLEAN') AS flags,
        count(*) - texts - flags AS numbers, count(*) FILTER (node::VARCHAR = '""') AS empties
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL') GROUP BY 1, 2, 3, 4
)
SELECT source_table, shop_id, kind, field_path, kind_lines, coalesce(lines, 0) AS line_count,
    coalesce(texts, 0) AS text_count, coalesce(numbers, 0) AS number_count, coalesce(flags, 0) AS boolean_count,
    coalesce(empties, 0) AS empty_count
FROM (SELECT source_table, shop_id, kind, count(*) AS kind_lines FROM records GROUP BY ALL)
JOIN (SELECT DISTINCT source_table, kind, field_path FROM counts) USING (source_table, kind)
LEFT JOIN counts USING (source_table, shop_id, kind, field_path)
