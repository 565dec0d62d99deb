-- uses: members
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY shop_id, collection_id) AS size FROM members)
SELECT shop_id, a.collection_id AS collection_a, b.collection_id AS collection_b, a.size AS size_a, b.size AS size_b,
    count(*) AS shared_count, shared_count / (size_a + size_b - shared_count) AS similarity
FROM sized a JOIN sized b USING (shop_id, product_id) WHERE a.collection_id < b.collection_id
GROUP BY 1, 2, 3, 4, 5 HAVING similarity >= 0.5
