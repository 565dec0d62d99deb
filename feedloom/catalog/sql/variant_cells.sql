-- The variant columns of a feed for every pair of product and variant that the product or inventory export lists.
-- uses: products, variants, inventory_items, storefronts
WITH pairs AS (
    SELECT 'products' AS lead, shop_id, product_id, variant_id FROM variants
    UNION ALL SELECT 'inventory', shop_id, product_id, variant_id FROM inventory_items
),
joined AS (
    SELECT pairs.*, p, v, products_url, country_code, coalesce(media, []) AS media, coalesce(prices, []) AS prices,
        [{'name': concat(o.name), 'value': o.value} FOR o IN coalesce(selected, [])] AS options,
        concat(v ->> 'price') AS exported, concat(v ->> 'compareAtPrice') AS compared,
        concat([o.value FOR o IN selected IF translate(o.name, @ascii_case) = 'color'][-1]) AS color
    FROM pairs
    LEFT JOIN products USING (shop_id, product_id)
    LEFT JOIN variants USING (shop_id, variant_id)
    LEFT JOIN storefronts USING (shop_id)
)
SELECT lead, shop_id, product_id, variant_id,
    concat(v ->> 'title') AS child_title, concat(v ->> 'barcode') AS gtin, concat(v ->> 'sku') AS sku,
    if(exported != '' AND compared != '', compared, exported) AS price,
    if(compared != '', exported, '') AS sale_price,
    exported AS price_without_override,
    concat(v ->> 'inventoryQuantity') AS inventory_quantity,
    concat(translate(v ->> 'inventoryPolicy', @ascii_case)) AS inventory_policy,
    concat(regexp_extract(v ->> '$.inventoryItem.id', @gid, 2)) AS inventory_item_id,
    if((v ->> 'availableForSale') = 'false' OR (v ->> '$.inventoryItem.tracked') = 'true'
        AND coalesce((v ->> 'inventoryQuantity')::BIGINT, 0) < 1 AND inventory_policy = 'deny',
        'out of stock', 'in stock') AS availability,
    concat((v ->> '$.inventoryItem.measurement.weight.value')::DOUBLE) AS weight,
    concat(MAP {'GRAMS': 'g', 'OUNCES': 'oz', 'POUNDS': 'lb', 'KILOGRAMS': 'kg'}
        [v ->> '$.inventoryItem.measurement.weight.unit']) AS weight_unit,
    trim(weight || ' ' || weight_unit) AS shipping_weight,
    coalesce(v ->> '$.inventoryItem.requiresShipping', 'false') AS requires_shipping,
    coalesce(v ->> 'taxable', 'false') AS taxable,
    concat(products_url || concat(p ->> 'handle', '?variant=', variant_id)) AS link,
    concat('platform_', coalesce(nullif(country_code, ''), 'xxx'), '_', product_id, '_', variant_id)
        AS gmc_transition_id,
    color,
    concat([o.value FOR o IN options IF translate(o.name, @ascii_case) = 'size'][-1]) AS size,
    concat([o.value FOR o IN options IF translate(o.name, @ascii_case) = 'material'][-1]) AS material,
    concat('{', array_to_string([
        to_json(o.name) || ':' || coalesce(to_json([x.value FOR x IN options IF x.name = o.name][-1]), 'null')
        FOR o, n IN options IF list_position([x.name FOR x IN options], o.name) = n
    ], ','), '}') AS variant_names,
    concat(v ->> '$.image.url') AS image_link,
    [image_link] || [m.src FOR m IN media IF contains(
        translate(concat(m.alt_text), @ascii_case),
        translate(regexp_replace(color, '^[[:space:]]+|[[:space:]]+$', '', 'g'), @ascii_case)
    )] AS images,
    concat(array_to_string([u FOR u, n IN images IF u != '' AND list_position(images, u) = n], ','))
        AS additional_variant_image_link,
    to_json([{
        'price': {
            'amount': round(coalesce(nullif(x ->> '$.price.amount', ''), '0')::DECIMAL(38, 4), 2)::VARCHAR,
            'currency_code': x ->> '$.price.currencyCode'
        },
        'compare_at_price': if((x ->> 'compareAtPrice') IS NULL, NULL, {
            'amount': round(coalesce(nullif(x ->> '$.compareAtPrice.amount', ''), '0')::DECIMAL(38, 4), 2)::VARCHAR,
            'currency_code': x ->> '$.compareAtPrice.currencyCode'
        })
    } FOR x IN prices])::VARCHAR AS presentment_prices
FROM joined
