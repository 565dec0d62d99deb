-- uses: requests, products, variants
WITH asked AS (
    SELECT DISTINCT request_id, shop_id, trim(element, ' ')::BIGINT AS product_id
    FROM (SELECT *, unnest(string_split(filters['ids'], ',')) AS element FROM requests)
    WHERE element SIMILAR TO ' *[0-9]{1,18} *'
)
SELECT request_id, product_id, p IS NOT NULL AS found, p ->> 'title' AS title,
    coalesce(list(variant_id ORDER BY variant_id) FILTER (variant_id IS NOT NULL), []) AS variant_ids
FROM asked LEFT JOIN products USING (shop_id, product_id) LEFT JOIN variants USING (shop_id, product_id)
GROUP BY ALL
