-- The levels of each variant's first line, numbered from the last one.
-- uses: inventory_items
WITH levels AS (
    SELECT i.*, row_number() OVER (PARTITION BY file_id, variant_line ORDER BY line_no DESC) AS level_no,
        coalesce(try_cast(regexp_extract(j ->> '$.location.id', @gid, 2) AS BIGINT), 0) AS location_id,
        concat(j ->> '$.location.name') AS location_name,
        [coalesce((q ->> 'quantity')::BIGINT, 0) FOR q IN json_extract(j, '$.quantities[*]')
            IF lower(q ->> 'name') = 'available'][1] AS available,
        from_json(j -> '$.location.fulfillmentService', '{"handle": "VARCHAR", "inventoryManagement": "BOOLEAN",
            "permitsSkuSharing": "BOOLEAN", "serviceName": "VARCHAR", "type": "VARCHAR"}') AS service
    FROM inventory_items i JOIN sound_lines l USING (file_id, variant_line)
    WHERE kind = 'InventoryLevel'
)
SELECT *, coalesce(available, 0) AS stock,
    json_object(
        'inventory_item_id', item_id, 'location_id', location_id, 'available', available,
        'location_name', location_name, 'fulfillment_service', coalesce(to_json(service), '""'::JSON)
    )::VARCHAR AS level_json
FROM levels
