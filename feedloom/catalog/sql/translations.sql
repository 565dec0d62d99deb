-- Every translation of every product line.
-- uses: sound_lines
WITH listed AS (
    SELECT shop_id, file_id, line_no, product_id,
        unnest(j -> '$.translations[*]') AS t, generate_subscripts(j -> '$.translations[*]', 1) AS n
    FROM sound_lines WHERE source_table = 'translation_lines'
)
SELECT shop_id, product_id, [file_id, line_no, n] AS place,
    concat(t ->> 'locale') AS locale, concat(t ->> 'key') AS key, concat(t ->> 'value') AS value,
    regexp_replace(concat(locale, '_', key), @forbidden) AS column_name
FROM listed
