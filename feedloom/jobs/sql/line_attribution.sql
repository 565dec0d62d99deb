-- uses: owned_lines
SELECT shop_id, file_id, line_no, kind, record_id, product_id, variant_id
FROM owned_lines WHERE source_table = 'product_lines' AND kind NOT IN ('unknown', 'skipped')
