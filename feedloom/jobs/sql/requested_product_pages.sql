-- uses: requests, catalog_index
WITH asked AS (
    SELECT request_id, shop_id,
        if(filters['since_id'] SIMILAR TO '[0-9]{1,18}', filters['since_id'], NULL)::BIGINT AS since_id,
        if(filters['limit'] SIMILAR TO '[0-9]{1,18}', filters['limit'], NULL)::BIGINT AS most
    FROM requests
)
SELECT request_id, shop_id, coalesce(since_id, 0) AS after_id,
    least(greatest(coalesce(most, 50), 1), 250)::INT AS page_size,
    (row_number() OVER (PARTITION BY request_id ORDER BY product_id))::INT AS page_place,
    product_id, title, variant_count
FROM asked JOIN catalog_index USING (shop_id)
WHERE coalesce(since_id, most) IS NOT NULL AND product_id > after_id
QUALIFY page_place <= page_size
