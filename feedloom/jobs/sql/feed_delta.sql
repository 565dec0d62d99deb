-- uses: listings
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY shop_id ORDER BY pull_no DESC) AS age FROM listings
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY shop_id, pull_no, product_id)
),
sides AS (
    SELECT shop_id, variant_id, age, arg_max(v, fetch_id) AS v FROM aged WHERE variant_id IS NOT NULL GROUP BY ALL
)
SELECT shop_id, variant_id,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    if(change_type != 'changed', '', concat_ws(',',
        if(o.v.barcode IS DISTINCT FROM n.v.barcode, 'barcode', NULL),
        if(o.v.compare_at_price IS DISTINCT FROM n.v.compare_at_price, 'compare_at_price', NULL),
        if(o.v.inventory_quantity IS DISTINCT FROM n.v.inventory_quantity, 'inventory_quantity', NULL),
        if(o.v.price IS DISTINCT FROM n.v.price, 'price', NULL),
        if(o.v.sku IS DISTINCT FROM n.v.sku, 'sku', NULL),
        if(o.v.title IS DISTINCT FROM n.v.title, 'title', NULL)
    )) AS changed_fields,
    o.v.price AS old_price, n.v.price AS new_price,
    o.v.inventory_quantity AS old_quantity, n.v.inventory_quantity AS new_quantity
FROM (FROM sides WHERE age = 2) o FULL JOIN (FROM sides WHERE age = 1) n USING (shop_id, variant_id)
WHERE change_type != 'changed' OR changed_fields != ''
