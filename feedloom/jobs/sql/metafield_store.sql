-- uses: attributes
WITH whole AS (
    SELECT *, json_object('value', concat(value), 'namespace', concat(namespace), 'description', description)::VARCHAR
        AS document
    FROM attributes
),
-- Take one byte too many, then drop the character that this byte belongs to.
cut AS (
    SELECT *, '[0-7C-F].([89AB].)*$' AS last_character,
        decode(unhex(regexp_extract(left(hex(namespaced_name) || '00', 510), '^((?:..)*)' || last_character, 1)))
            AS store_key,
        decode(unhex(regexp_extract(left(hex(document) || '00', 131070), '^((?:..)*)' || last_character, 1)))
            AS store_value
    FROM whole
)
SELECT shop_id, owner_type, owner_id, store_key, store_value, store_value != document AS truncated
FROM cut
WINDOW same_key AS (PARTITION BY shop_id, owner_type, owner_id, store_key ORDER BY file_id DESC, line_no DESC)
QUALIFY row_number() OVER same_key = 1
