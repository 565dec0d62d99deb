-- uses: attributes, translations
WITH options AS (
    SELECT *, unnest(j -> '$.selectedOptions[*]') AS o, generate_subscripts(j -> '$.selectedOptions[*]', 1) AS n
    FROM sound_lines WHERE source_table = 'product_lines' AND kind = 'ProductVariant'
),
sightings(shop_id, source, column_name, place) AS (
    SELECT shop_id, 'option', concat('variant_', translate(o ->> 'name', @ascii_case)), [file_id, line_no, n]
    FROM options
    UNION ALL SELECT shop_id, 'meta', column_name, [file_id, line_no] FROM attributes
    UNION ALL SELECT shop_id, 'translation', column_name, place FROM translations
)
SELECT shop_id, source, column_name,
    row_number() OVER (PARTITION BY shop_id, source ORDER BY min(place))::INT AS column_no
FROM sightings GROUP BY 1, 2, 3
