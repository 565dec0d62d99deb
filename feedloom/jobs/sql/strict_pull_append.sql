-- uses: fetches
SELECT shop_id, pull_no, sum(n)::BIGINT AS offered_rows, count(*) FILTER (n > 1) AS clashing_keys,
    min(product_id) FILTER (n > 1) AS first_clash, if(clashing_keys = 0, offered_rows, 0) AS stored_rows
FROM (SELECT shop_id, pull_no, product_id, count(*) AS n FROM fetches GROUP BY ALL) GROUP BY 1, 2
