-- uses: collections, members
WITH metafields AS (
    SELECT shop_id, named_id AS collection_id, to_json(list({
        'key': concat(j ->> 'key'), 'value': concat(j ->> 'value'), 'namespace': concat(j ->> 'namespace'),
        'description': concat(j ->> 'description')
    } ORDER BY file_id DESC, line_no DESC))::VARCHAR AS meta
    FROM sound_lines WHERE source_table = 'collection_lines' AND kind = 'Metafield' GROUP BY 1, 2
),
by_kind AS (
    SELECT shop_id, product_id, kind,
        string_agg(concat(handle), '|' ORDER BY joined) AS handles,
        string_agg(concat(title), '|' ORDER BY joined) AS titles,
        string_agg(collection_id, '|' ORDER BY joined) AS ids,
        '{' || string_agg(concat('"', collection_id, '":', coalesce(meta, '[]')), ',' ORDER BY joined) || '}' AS metas
    FROM members JOIN collections USING (shop_id, collection_id) LEFT JOIN metafields USING (shop_id, collection_id)
    GROUP BY ALL
)
SELECT shop_id, concat(product_id) AS item_group_id,
    concat(c.handles) AS custom_collections_handle, concat(c.titles) AS custom_collections_title,
    concat(c.ids) AS custom_collections_id,
    concat(s.handles) AS smart_collections_handle, concat(s.titles) AS smart_collections_title,
    concat(s.ids) AS smart_collections_id,
    coalesce(c.metas, '[]') AS custom_collections_meta, coalesce(s.metas, '[]') AS smart_collections_meta
FROM (FROM by_kind WHERE kind = 'custom') c FULL JOIN (FROM by_kind WHERE kind = 'smart') s USING (shop_id, product_id)
