-- uses: products, variants
WITH declared AS (
    SELECT shop_id, product_id, translate(o ->> 'name', @ascii_case) AS option_name, last(o ORDER BY n) AS entry
    FROM (SELECT *, unnest(p -> '$.options[*]') AS o, generate_subscripts(p -> '$.options[*]', 1) AS n FROM products)
    WHERE option_name IS NOT NULL GROUP BY ALL
),
offered AS (
    SELECT shop_id, product_id, translate(o.name, @ascii_case) AS option_name, list(o.value) AS used
    FROM (SELECT *, unnest(selected) AS o FROM variants) GROUP BY ALL
)
SELECT shop_id, product_id, option_name, (entry ->> 'position')::INT AS option_position,
    entry ->> '$.values[*]' AS option_values,
    [x FOR x IN option_values IF NOT list_contains(coalesce(used, []), x)] AS unused_values
FROM declared LEFT JOIN offered USING (shop_id, product_id, option_name)
