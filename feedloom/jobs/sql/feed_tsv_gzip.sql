-- uses: text_records
SELECT shop_id, record_no, array_to_string([
    if(c != '', '"' || regexp_replace(regexp_replace(c, '[\t\r\n]', ' ', 'g'), '(["\\])', '\\\1', 'g') || '"', '')
    FOR c IN cells
], chr(9)) AS record_text
FROM text_records
