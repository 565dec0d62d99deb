-- uses: translations
SELECT shop_id, product_id, column_name, last(value ORDER BY place) AS cell FROM translations GROUP BY ALL
