-- uses: variants, last_prices
WITH paired AS (
    SELECT m.shop_id, variant_id, country, currency, market_text::DECIMAL(38, 4) AS market_amount,
        nullif([x ->> '$.price.amount' FOR x IN prices IF (x ->> '$.price.currencyCode') = currency][1], '')
            ::DECIMAL(38, 4) AS feed_amount
    FROM variants JOIN last_prices m ON m.shop_id = variants.shop_id AND m.id = concat(variant_id)
    WHERE country IS NOT NULL
)
SELECT *, market_amount - feed_amount AS gap FROM paired WHERE abs(gap) * 100 > abs(feed_amount)
