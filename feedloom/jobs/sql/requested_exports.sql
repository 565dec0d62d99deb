-- uses: request_validation, request_settings
-- uses: product_feed, metafield_feed, translation_feed, collection_feed, inventory_feed, location_feed
WITH served AS (
    SELECT shop_id, s.*,
        if(driver = 'inventory_item' AND with_levels AND inventory_level_explode, 'levels', driver) AS feed
    FROM requests JOIN request_validation USING (request_id) JOIN request_settings s USING (request_id)
    WHERE valid AND shop_id IS NOT NULL AND request_type IS DISTINCT FROM 'list'
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY requested_at DESC, request_id DESC) = 1
),
feed_rows AS (
    SELECT shop_id, 'products' AS feed FROM product_feed
    UNION ALL SELECT shop_id, 'meta' FROM metafield_feed
    UNION ALL SELECT shop_id, 'translations' FROM translation_feed GROUP BY shop_id, product_id
    UNION ALL SELECT shop_id, 'collections' FROM collection_feed
    UNION ALL SELECT shop_id, 'inventory_item' FROM inventory_feed
    UNION ALL SELECT shop_id, 'levels' FROM location_feed
)
SELECT shop_id, request_id, modules, driver, count(feed_rows.feed) AS row_count
FROM served LEFT JOIN feed_rows USING (shop_id, feed) GROUP BY ALL
