-- uses: collections, members, variant_availability
SELECT shop_id, collection_id, title, kind, count(DISTINCT product_id) AS member_count,
    count(DISTINCT product_id) FILTER (p IS NOT NULL) AS known_count,
    count(DISTINCT product_id) FILTER (availability = 'in stock') AS in_stock_count,
    min(amount) AS min_price, max(amount) AS max_price
FROM collections
LEFT JOIN members USING (shop_id, collection_id)
LEFT JOIN products USING (shop_id, product_id)
LEFT JOIN variants USING (shop_id, product_id)
LEFT JOIN variant_availability USING (shop_id, variant_id)
GROUP BY ALL
