-- Each request once, with its options and product filters as maps, and the names of the switches that are on.
WITH once AS (SELECT DISTINCT ON (request_id) * FROM export_requests),
pairs AS (
    SELECT request_id, 'option' AS part, unnest(connection_info) AS pair, generate_subscripts(connection_info, 1) AS n
    FROM once
    UNION ALL
    SELECT request_id, 'filter', unnest(product_filters), generate_subscripts(product_filters, 1) FROM once
),
last_pairs AS (
    SELECT request_id, part, pair.name AS name, last(pair.value ORDER BY n) AS value
    FROM pairs WHERE pair.name IS NOT NULL GROUP BY ALL
),
maps AS (
    SELECT request_id,
        map_from_entries(list((name, value)) FILTER (part = 'option')) AS options,
        map_from_entries(list((name, value)) FILTER (part = 'filter')) AS filters,
        list(name) FILTER (part = 'option' AND lower(trim(value, ' ')) IN ('1', 'true', 'on', 'yes')) AS switches
    FROM last_pairs GROUP BY ALL
)
SELECT once.*, options, filters, coalesce(switches, []) AS switches FROM once LEFT JOIN maps USING (request_id)
