-- uses: products
SELECT translate(trim(raw_tag, ' '), @ascii_case) AS tag, count(DISTINCT (shop_id, product_id)) AS product_estimate,
    (SELECT count(*) FROM products) AS product_total
FROM (SELECT *, unnest(tags) AS raw_tag FROM products)
WHERE tag != '' GROUP BY 1 HAVING product_estimate * 100 >= (SELECT count(*) FROM products)
