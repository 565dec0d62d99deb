-- The first line of each product, with its own media and its publications.
-- uses: sound_lines
WITH firsts AS (
    FROM sound_lines WHERE source_table = 'product_lines' AND kind = 'Product'
    QUALIFY row_number() OVER (PARTITION BY shop_id, product_id ORDER BY file_id, line_no) = 1
),
children AS (
    SELECT file_id, product_line,
        list({
            'height': (j ->> '$.preview.image.height')::INT, 'width': (j ->> '$.preview.image.width')::INT,
            'src': j ->> '$.preview.image.url', 'alt_text': j ->> '$.preview.image.altText'
        } ORDER BY line_no) FILTER (
            kind = 'MediaImage' AND variant_id IS NULL AND (j ->> '$.preview.image.url') IS NOT NULL
        ) AS media,
        list(
            from_json(j -> 'publication', '{"catalog": {"title": "VARCHAR"}, "id": "VARCHAR", "name": "VARCHAR"}')
            ORDER BY line_no
        ) FILTER (kind = 'Publication') AS publications,
        list(record_id ORDER BY line_no) FILTER (kind = 'Publication') AS publication_ids
    FROM sound_lines WHERE source_table = 'product_lines' GROUP BY ALL
)
SELECT shop_id, product_id, j AS p,
    (j ->> 'createdAt')::TIMESTAMP AS created_at, (j ->> 'publishedAt')::TIMESTAMP AS published_at,
    coalesce(from_json(j -> 'tags', '["VARCHAR"]'), []) AS tags,
    coalesce(media, []) AS media, publications, coalesce(publication_ids, []) AS publication_ids
FROM firsts JOIN children USING (file_id, product_line)
