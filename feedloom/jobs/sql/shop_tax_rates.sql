WITH countries AS (
    SELECT shop_id, code, min(country_id) AS place, arg_max(json_object('name', concat(name), 'tax', tax, 'provinces', [
        json_object('tax', coalesce(to_json(p.tax), '""'::JSON), 'name', concat(p.name), 'tax_name', concat(p.tax_name))
        FOR p IN coalesce(provinces, [])
    ]), country_id) AS rates
    FROM tax_countries WHERE code IN ('US', 'CA') AND tax IS NOT NULL GROUP BY ALL
)
SELECT shop_id, coalesce('{' || string_agg('"' || code || '":' || rates, ',' ORDER BY place) || '}', '[]') AS tax_rates
FROM shops LEFT JOIN countries USING (shop_id) GROUP BY ALL
