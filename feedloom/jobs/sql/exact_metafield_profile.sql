-- The true numbers that the metafield profile estimates.
-- uses: attributes
SELECT shop_id, owner_type, concat(namespace) AS namespace, concat(key) AS meta_key, count(*) AS line_count,
    count(*) FILTER (concat(value) = '') AS blank_count, max(strlen(concat(value))) AS max_value_bytes,
    count(DISTINCT owner_id) AS owner_count, count(DISTINCT nullif(value, '')) AS value_count
FROM attributes GROUP BY 1, 2, 3, 4
