-- uses: counted_products
WITH judged AS (
    SELECT *, created_at >= '2023-01-01' AND override != if(published_at IS NULL, 'kept', 'replaced') AS passes
    FROM (SELECT *, unnest(['kept', 'replaced', 'removed']) AS override FROM counted_products)
)
SELECT shop_id, override, count(*) FILTER (passes) AS product_count,
    sum(if(passes, variants, 0))::BIGINT AS variant_count
FROM judged GROUP BY ALL
