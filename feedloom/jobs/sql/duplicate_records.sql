-- uses: sound_lines
WITH lines AS (
    SELECT *, first(line_text) OVER (PARTITION BY shop_id, kind, record_id ORDER BY file_id, line_no) AS kept_text
    FROM sound_lines WHERE source_table = 'product_lines' AND kind IN ('Product', 'ProductVariant')
)
SELECT shop_id, kind, record_id, count(*) AS copies, count(*) FILTER (line_text != kept_text) AS differing_copies,
    min(file_id) AS kept_file_id, first(line_no ORDER BY file_id, line_no) AS kept_line_no
FROM lines GROUP BY ALL HAVING copies > 1
