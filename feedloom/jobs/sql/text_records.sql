-- The numbered records of the feed of text fields, as lists.
-- uses: products, variants
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY product_id, variant_id) AS record_no,
    [concat(variant_id), concat(product_id), p ->> 'title', p ->> 'descriptionHtml', p ->> 'vendor', v ->> 'title',
        v ->> 'sku'] AS cells
FROM products LEFT JOIN variants USING (shop_id, product_id)
UNION ALL
SELECT DISTINCT shop_id, 0, ['id', 'item_group_id', 'parent_title', 'description', 'brand', 'child_title', 'sku']
FROM products
