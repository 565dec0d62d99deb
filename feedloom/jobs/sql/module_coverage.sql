-- uses: products, inventory_items, translations, members
WITH listed AS (
    SELECT shop_id, product_id, 'products' AS module FROM products
    UNION SELECT shop_id, product_id, 'meta' FROM sound_lines WHERE source_table = 'metafield_lines'
    UNION SELECT shop_id, product_id, 'inventory_item' FROM inventory_items WHERE product_id IS NOT NULL
    UNION SELECT shop_id, product_id, 'translations' FROM translations
    UNION SELECT shop_id, product_id, 'collections' FROM members
),
each_module AS (
    SELECT shop_id, list(module) AS listers,
        unnest(['products', 'meta', 'inventory_item', 'translations', 'collections']) AS module
    FROM listed GROUP BY shop_id, product_id
)
SELECT shop_id, module, count(*) FILTER (module IN listers) AS listed_count,
    count(*) FILTER ('products' IN listers AND module NOT IN listers) AS lost_count,
    count(*) FILTER ('products' NOT IN listers AND module IN listers) AS unknown_count
FROM each_module GROUP BY ALL
