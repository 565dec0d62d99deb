-- uses: listings
SELECT shop_id, variant_id, fetch_id,
    if(v.inventory_management != '' AND coalesce(v.inventory_quantity, 0) < 1 AND lower(v.inventory_policy) = 'deny',
        'sold_out', 'restocked') AS change_type,
    updated_at AS changed_at, v.inventory_quantity
FROM listings WHERE variant_id IS NOT NULL
QUALIFY change_type != lag(change_type) OVER (PARTITION BY shop_id, variant_id ORDER BY updated_at, fetch_id)
