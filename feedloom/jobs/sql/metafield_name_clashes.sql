-- uses: attributes
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY shop_id, column_name, owner_id) AS own_sources
    FROM (SELECT DISTINCT shop_id, column_name, owner_id, [concat(namespace), concat(key)] AS source FROM attributes)
)
SELECT shop_id, column_name, count(DISTINCT source) AS source_count, count(DISTINCT owner_id) AS owner_count,
    count(DISTINCT owner_id) FILTER (own_sources > 1) AS losing_owner_count
FROM uses GROUP BY ALL HAVING source_count > 1
