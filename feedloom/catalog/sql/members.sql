-- uses: sound_lines
SELECT shop_id, named_id AS collection_id, record_id AS product_id, min([file_id, line_no]) AS joined
FROM sound_lines WHERE source_table = 'collection_lines' AND kind = 'Product' GROUP BY 1, 2, 3
