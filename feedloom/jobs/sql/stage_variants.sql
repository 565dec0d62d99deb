-- uses: variants
SELECT shop_id, variant_id, product_id, v ->> 'title' AS title, v ->> 'sku' AS sku, v ->> 'barcode' AS barcode,
    amount AS price, compare_at_amount AS compare_at_price, (v ->> 'inventoryQuantity')::BIGINT AS inventory_quantity,
    [{
        'currency': x ->> '$.price.currencyCode', 'amount': nullif(x ->> '$.price.amount', '')::DECIMAL(38, 4),
        'compare_at_amount': nullif(x ->> '$.compareAtPrice.amount', '')::DECIMAL(38, 4)
    } FOR x IN prices] AS presentment,
    media_urls
FROM variants
