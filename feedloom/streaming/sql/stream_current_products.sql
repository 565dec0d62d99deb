-- uses: fetches
SELECT shop_id, product_id, fetch_id, updated_at, title, status,
    coalesce(list_sort([v.id FOR v IN variants]), []) AS variant_ids,
    coalesce(list_sum([v.inventory_quantity FOR v IN variants]), 0)::BIGINT AS total_quantity
FROM fetches QUALIFY row_number() OVER (PARTITION BY shop_id, product_id ORDER BY updated_at DESC, fetch_id DESC) = 1
