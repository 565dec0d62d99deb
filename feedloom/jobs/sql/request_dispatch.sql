-- uses: request_validation, request_settings, shop_summary
-- uses: product_feed, metafield_feed, translation_feed, collection_feed, inventory_feed, location_feed
WITH named AS (FROM shops QUALIFY count(*) OVER (PARTITION BY shop_name) = 1),
judged AS (
    SELECT request_id, named.shop_id, requested_at,
        if(driver = 'inventory_item' AND with_levels AND inventory_level_explode, 'levels', driver) AS feed,
        CASE
            WHEN NOT valid THEN 'invalid'
            WHEN named.shop_id IS NULL THEN 'unknown_shop'
            WHEN request_type = 'list' THEN 'listed'
            WHEN use_gmc_transition_id AND concat(country_code) = '' THEN 'no_country'
        END AS verdict
    FROM requests JOIN request_validation USING (request_id) JOIN request_settings USING (request_id)
    LEFT JOIN named ON shop_name = options['shop_name']
),
decided AS (
    SELECT *, coalesce(verdict, if(row_number() OVER newest_first = 1, 'exported', 'superseded')) AS outcome
    FROM judged
    WINDOW newest_first AS (PARTITION BY shop_id, verdict ORDER BY requested_at DESC, request_id DESC)
),
feed_sizes AS (
    SELECT shop_id, 'products' AS feed, count(*) AS size FROM product_feed GROUP BY 1
    UNION ALL SELECT shop_id, 'meta', count(*) FROM metafield_feed GROUP BY 1
    UNION ALL SELECT shop_id, 'translations', count(DISTINCT product_id) FROM translation_feed GROUP BY 1
    UNION ALL SELECT shop_id, 'collections', count(*) FROM collection_feed GROUP BY 1
    UNION ALL SELECT shop_id, 'inventory_item', count(*) FROM inventory_feed GROUP BY 1
    UNION ALL SELECT shop_id, 'levels', count(*) FROM location_feed GROUP BY 1
)
SELECT request_id, shop_id AS named_shop_id, outcome, if(outcome = 'listed', product_count, NULL) AS product_count,
    if(outcome = 'exported', coalesce(size, 0), NULL) AS row_count
FROM decided LEFT JOIN shop_summary USING (shop_id) LEFT JOIN feed_sizes USING (shop_id, feed)
