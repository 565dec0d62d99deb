-- uses: requests
WITH judged AS (
    SELECT request_id,
        [coalesce(f.name, '<empty_filter_name>') FOR f IN product_filters IF f.name IS NULL OR f.name NOT IN (
            'ids', 'limit', 'since_id', 'title', 'vendor', 'handle', 'product_type', 'status', 'collection_id',
            'published_status', 'fields', 'presentment_currencies'
        )] AS unknown_filters,
        concat_ws(',',
            if(options['protocol'] = 'api', NULL, 'protocol'),
            if(options['client'] = 'platformmodular' OR options['client'] = 'platform' AND (
                options['data_types'] IS NOT NULL
                OR switches && ['meta', 'collections', 'collections_meta', 'inventory_level', 'inventory_item']
            ), NULL, 'client'),
            if(coalesce(options['oauth_token'], options['password'], '') = '', 'token', NULL),
            if(regexp_full_match(options['shop_name'], '[A-Za-z0-9_-]+'), NULL, 'shop_name'),
            if(NOT string_split(options['data_types'], ',') <@ [
                'products', 'inventory_item', 'meta', 'translations', 'collections',
                'inventory_level', 'collections_meta'
            ], 'data_types', NULL),
            if(len(unknown_filters) > 0, 'product_filters', NULL),
            if(len([f FOR f IN meta_filters IF f.name IS DISTINCT FROM 'namespace']) > 0, 'meta_filters', NULL),
            if(request_type NOT IN ('get', 'list'), 'request_type', NULL)
        ) AS errors
    FROM requests
)
SELECT request_id, errors = '' AS valid, errors, concat(array_to_string(unknown_filters, ',')) AS bad_filters
FROM judged
