-- uses: usable_prices
SELECT shop_id, country, id, nullif(pricing.price.amount, '') AS market_text, pricing.price.currencyCode AS currency
FROM usable_prices
QUALIFY row_number() OVER (PARTITION BY shop_id, country, id ORDER BY file_id DESC, line_no DESC) = 1
