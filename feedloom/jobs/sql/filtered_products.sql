-- uses: requests, products, members
WITH latest AS (
    SELECT shop_id, request_id, map_from_entries([e FOR e IN map_entries(filters) IF e.value != '']) AS f,
        map_from_entries([(e.key, e.value::BIGINT) FOR e IN map_entries(filters) IF e.value SIMILAR TO '[0-9]{1,18}'])
            AS numbers,
        coalesce(filters['published_status'], options['product_published_status'], 'published') AS visibility
    FROM requests WHERE len(product_filters) > 0
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT shop_id, product_id, request_id, p ->> 'title' AS title
FROM products JOIN latest USING (shop_id)
WHERE (f['title'] IS NULL OR f['title'] = (p ->> 'title'))
    AND (f['vendor'] IS NULL OR f['vendor'] = (p ->> 'vendor'))
    AND (f['product_type'] IS NULL OR f['product_type'] = (p ->> 'productType'))
    AND (f['ids'] IS NULL OR concat(product_id) IN [trim(x, ' ') FOR x IN string_split(f['ids'], ',')])
    AND (f['handle'] IS NULL OR (p ->> 'handle') IN [trim(x, ' ') FOR x IN string_split(f['handle'], ',')])
    AND (f['status'] IS NULL OR lower(p ->> 'status') IN [trim(x, ' ') FOR x IN string_split(lower(f['status']), ',')])
    AND product_id > coalesce(numbers['since_id'], 0)
    AND visibility != if(published_at IS NULL, 'published', 'unpublished')
    AND (numbers['collection_id'] IS NULL OR EXISTS (
        FROM members m
        WHERE m.shop_id = products.shop_id AND m.product_id = products.product_id
            AND m.collection_id = numbers['collection_id']
    ))
QUALIFY numbers['limit'] IS NULL OR row_number() OVER (PARTITION BY shop_id ORDER BY product_id) <= numbers['limit']
