-- uses: requests
WITH typed AS (
    SELECT *, string_split(coalesce(options['data_types'], 'products'), ',') AS listed,
        [
            if('meta' IN switches, 'meta', ''),
            if(switches && ['collections', 'collections_meta'], 'collections', ''),
            if(switches && ['inventory_item', 'inventory_level'], 'inventory_item', '')
        ] || listed AS wanted,
        ['inventory_item', 'products', 'meta', 'translations', 'collections'] AS known
    FROM requests
)
SELECT request_id,
    concat(array_to_string([m FOR m, n IN wanted IF m IN known AND list_position(wanted, m) = n], ',')) AS modules,
    concat([m FOR m IN known IF m IN wanted][1]) AS driver,
    list_contains(switches || listed, 'inventory_level') AS with_levels,
    list_contains(switches || listed, 'collections_meta') AS with_collection_meta,
    'metafields_split_columns' IN switches AS metafields_split_columns,
    'variant_names_split_columns' IN switches AS variant_names_split_columns,
    'inventory_level_explode' IN switches AS inventory_level_explode,
    'include_presentment_prices' IN switches OR options['include_presentment_prices'] IS NULL
        AS include_presentment_prices,
    'compare_price_override' IN switches OR options['compare_price_override'] IS NULL AS compare_price_override,
    'use_gmc_transition_id' IN switches AS use_gmc_transition_id,
    'use_metafield_namespaces' IN switches AS use_metafield_namespaces,
    [trim(f, ' ') FOR f IN string_split(concat(options['extra_parent_fields']), ',') IF trim(f, ' ') != '']
        AS extra_parent_fields
FROM typed
