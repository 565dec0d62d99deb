-- uses: listings
SELECT shop_id, product_id, coalesce(v.id, 0) AS variant_id, fetch_id, title AS parent_title, vendor AS brand,
    if(published_at IS NULL, 'unpublished', 'published') AS published_status, v.title AS child_title,
    v.barcode AS gtin, v.sku, v.price, v.compare_at_price, v.inventory_quantity
FROM listings
QUALIFY row_number() OVER (PARTITION BY shop_id, product_id, coalesce(v.id, 0) ORDER BY fetch_id DESC) = 1
