-- uses: text_records
SELECT shop_id, record_no,
    array_to_string([if(c != '', '"' || replace(c, '"', '""') || '"', '') FOR c IN cells], ',') AS record_text
FROM text_records
