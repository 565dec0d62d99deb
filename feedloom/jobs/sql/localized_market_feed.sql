-- uses: products, variants, translations, last_prices
WITH titles AS (
    SELECT shop_id, product_id, nullif(last(value ORDER BY place), '') AS french
    FROM translations WHERE locale = 'fr' AND key = 'title' GROUP BY ALL
)
SELECT variants.shop_id, variant_id, product_id, coalesce(french, p ->> 'title', '') AS title,
    french IS NOT NULL AS translated, coalesce(market_text, v ->> 'price', '') AS price,
    if(market_text IS NULL, '', concat(currency)) AS currency, market_text IS NOT NULL AS market_priced
FROM variants JOIN products USING (shop_id, product_id) LEFT JOIN titles USING (shop_id, product_id)
LEFT JOIN last_prices m ON m.shop_id = variants.shop_id AND m.id = concat(variant_id) AND country = 'CA'
WHERE published_at IS NOT NULL
