-- uses: attributes
SELECT shop_id, file_id, line_no, product_id, variant_id, namespaced_name AS column_name, key AS meta_key,
    value AS meta_value
FROM attributes WHERE namespace = 'feed-app'
