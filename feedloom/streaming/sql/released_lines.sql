-- The lines of the product files that are finished and whole.
-- uses: stream_export_status, file_completeness
FROM product_lines
SEMI JOIN (FROM stream_export_status WHERE outcome = 'ready') USING (shop_id, file_id)
SEMI JOIN (
    FROM file_completeness WHERE data_type = 'products' AND verdict IN ('complete', 'long', 'unreported')
) USING (shop_id, file_id)
