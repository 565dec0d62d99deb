-- uses: variants
SELECT shop_id, variant_id, product_id, file_id, line_no, v ->> 'sku' AS sku, v ->> 'price' AS price,
    len(prices) AS presentment_count
FROM variants
