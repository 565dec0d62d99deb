-- uses: products, translations
WITH latest AS (
    SELECT shop_id, product_id, locale, key, last(value ORDER BY place) AS text FROM translations GROUP BY ALL
),
sizes AS (SELECT shop_id, count(*) AS size FROM products GROUP BY ALL)
SELECT shop_id, locale, key AS field_key, coalesce(size, 0) AS product_count,
    count(*) FILTER (text != '' AND p IS NOT NULL) AS translated_count,
    count(*) FILTER (text != '' AND p IS NULL) AS unknown_count, translated_count / size AS share
FROM latest LEFT JOIN products USING (shop_id, product_id) LEFT JOIN sizes USING (shop_id)
GROUP BY shop_id, locale, key, size
