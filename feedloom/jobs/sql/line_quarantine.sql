-- uses: owned_lines
SELECT source_table, shop_id, file_id, line_no, reason, line_bytes FROM owned_lines WHERE reason IS NOT NULL
