-- uses: metafield_store
SELECT shop_id, owner_type, owner_id, count(*) AS key_count,
    to_json(map_from_entries(list((store_key, store_value) ORDER BY store_key)))::VARCHAR AS attributes
FROM metafield_store GROUP BY ALL
