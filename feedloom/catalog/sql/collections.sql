-- The last line of each collection.
-- uses: sound_lines
SELECT shop_id, record_id AS collection_id, j ->> 'handle' AS handle, j ->> 'title' AS title,
    if((j ->> 'ruleSet') IS NULL, 'custom', 'smart') AS kind
FROM sound_lines l WHERE l.kind = 'Collection'
QUALIFY row_number() OVER (PARTITION BY shop_id, record_id ORDER BY file_id DESC, line_no DESC) = 1
