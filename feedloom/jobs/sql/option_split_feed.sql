-- uses: variants
SELECT shop_id, variant_id, concat('variant_', translate(o.name, @ascii_case)) AS column_name,
    last(concat(o.value) ORDER BY n) AS cell
FROM (SELECT *, unnest(selected) AS o, generate_subscripts(selected, 1) AS n FROM variants) GROUP BY ALL
