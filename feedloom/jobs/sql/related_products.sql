-- uses: members
WITH focused AS (FROM members QUALIFY count(*) OVER (PARTITION BY shop_id, collection_id) <= 250)
SELECT shop_id, a.product_id,
    row_number() OVER (PARTITION BY shop_id, a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS place,
    b.product_id AS related_id, count(*) AS shared_count
FROM focused a JOIN focused b USING (shop_id, collection_id) WHERE a.product_id != b.product_id
GROUP BY shop_id, a.product_id, b.product_id QUALIFY place <= 5
