-- uses: listings
WITH observations AS (
    SELECT shop_id, variant_id, updated_at, v.price, v.compare_at_price FROM listings WHERE variant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id, variant_id, updated_at ORDER BY fetch_id DESC) = 1
),
changes AS (
    FROM observations WINDOW w AS (PARTITION BY shop_id, variant_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
        OR compare_at_price IS DISTINCT FROM lag(compare_at_price) OVER w
)
SELECT shop_id, variant_id, (row_number() OVER w)::INT AS period_no, price, compare_at_price, updated_at AS valid_from,
    lead(updated_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY shop_id, variant_id ORDER BY updated_at)
