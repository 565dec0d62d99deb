-- uses: products, variants
WITH judged AS (
    SELECT shop_id, variant_id, product_id, concat(v ->> 'barcode') AS code, [
        if(code = '', 'no_gtin', NULL),
        if(code = '' OR code SIMILAR TO '[0-9]{8}|[0-9]{12,14}' AND ltrim(code, '0') != ''
            AND list_sum([
                try_cast(d AS INT) * if(n % 2 = 0, 3, 1) FOR d, n IN string_split(reverse(code), '')
            ]) % 10 = 0,
            NULL, 'bad_gtin'),
        if(amount != 0, NULL, 'no_price'),
        if(amount >= compare_at_amount, 'sale_not_lower', NULL),
        if((v ->> '$.image.url') != '' OR len([m FOR m IN media IF m.src != '']) > 0, NULL, 'no_image'),
        if((p ->> 'descriptionHtml') != '', NULL, 'no_description'),
        if((v ->> '$.inventoryItem.requiresShipping') = 'true'
            AND coalesce((v ->> '$.inventoryItem.measurement.weight.value')::DOUBLE, 0) = 0, 'no_weight', NULL)
    ] AS issues
    FROM variants JOIN products USING (shop_id, product_id)
)
FROM (SELECT shop_id, variant_id, unnest(issues) AS issue, product_id FROM judged) WHERE issue IS NOT NULL
