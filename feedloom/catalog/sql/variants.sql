-- The first line of each variant, with its presentment prices and media.
-- uses: sound_lines
WITH firsts AS (
    FROM sound_lines WHERE source_table = 'product_lines' AND kind = 'ProductVariant'
    QUALIFY row_number() OVER (PARTITION BY shop_id, variant_id ORDER BY file_id, line_no) = 1
),
children AS (
    SELECT file_id, variant_line,
        list(j ORDER BY line_no) FILTER (kind = 'PresentmentPrice') AS prices,
        list(j ->> '$.preview.image.url' ORDER BY line_no)
            FILTER (kind = 'MediaImage' AND (j ->> '$.preview.image.url') IS NOT NULL) AS media_urls
    FROM sound_lines WHERE source_table = 'product_lines' GROUP BY ALL
)
SELECT shop_id, variant_id, product_id, file_id, line_no, j AS v,
    nullif(j ->> 'price', '')::DECIMAL(38, 4) AS amount,
    nullif(j ->> 'compareAtPrice', '')::DECIMAL(38, 4) AS compare_at_amount,
    coalesce(from_json(j -> 'selectedOptions', '[{"name": "VARCHAR", "value": "VARCHAR"}]'), []) AS selected,
    coalesce(prices, []) AS prices, coalesce(media_urls, []) AS media_urls
FROM firsts JOIN children USING (file_id, variant_line)
