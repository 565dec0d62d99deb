-- uses: products, variants
SELECT shop_id, variant_id, concat(p ->> 'productType') AS product_type, amount AS price,
    quantile_disc(amount, 0.5) OVER peers AS median_price, count(*) OVER peers AS group_size
FROM variants JOIN products USING (shop_id, product_id) WHERE amount > 0
WINDOW peers AS (PARTITION BY shop_id, concat(p ->> 'productType'))
QUALIFY group_size >= 5 AND (price > median_price * 10 OR price * 10 < median_price)
