-- uses: released_lines
WITH held AS (
    SELECT shop_id, count(DISTINCT file_id) AS files
    FROM product_lines ANTI JOIN released_lines USING (shop_id, file_id) GROUP BY ALL
)
SELECT feed.*, coalesce(files, 0) AS held_files
FROM (WITH product_lines AS (FROM released_lines) FROM (@product_feed)) AS feed LEFT JOIN held USING (shop_id)
