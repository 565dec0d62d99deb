-- uses: variants
SELECT shop_id, translate(trim(v ->> 'sku', ' '), @ascii_case) AS sku_key, count(*) AS variant_count,
    count(DISTINCT product_id) AS product_count, count(DISTINCT amount) AS price_count,
    min(variant_id) AS first_variant_id
FROM variants WHERE sku_key != '' GROUP BY ALL HAVING variant_count > 1
