-- uses: inventory_levels
SELECT shop_id, location_id, concat(item ->> '$.unitCost.currencyCode') AS currency, count(*) AS level_count,
    count(*) FILTER (stock < 0) AS oversold_count, coalesce(sum(stock) FILTER (stock > 0), 0)::BIGINT AS units,
    coalesce(sum(stock * nullif(item ->> '$.unitCost.amount', '')::DECIMAL(38, 4)) FILTER (stock > 0), 0) AS stock_value
FROM inventory_levels WHERE (item ->> 'tracked') = 'true' GROUP BY ALL
