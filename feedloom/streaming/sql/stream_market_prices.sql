-- uses: usable_prices
SELECT shop_id, concat(country) AS market, id::BIGINT AS variant_id,
    nullif(pricing.price.amount, '')::DECIMAL(38, 4) AS amount, pricing.price.currencyCode AS currency, file_id
FROM usable_prices WHERE id SIMILAR TO '[0-9]{1,18}'
QUALIFY row_number() OVER (PARTITION BY shop_id, market, variant_id ORDER BY file_id DESC, line_no DESC) = 1
