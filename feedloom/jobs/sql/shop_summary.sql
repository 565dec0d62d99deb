-- uses: counted_products
SELECT shop_id, domain, country_code, count(product_id) AS product_count, count(published_at) AS published_count,
    count(*) FILTER (variants = 0) AS childless_count, coalesce(sum(variants), 0)::BIGINT AS variant_count,
    coalesce(max(variants), 0) AS max_variants, max((p ->> 'updatedAt')::TIMESTAMP) AS last_updated_at,
    published_count > 50000 AS needs_chunking
FROM shops LEFT JOIN counted_products USING (shop_id) GROUP BY 1, 2, 3
