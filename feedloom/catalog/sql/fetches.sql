SELECT DISTINCT ON (fetch_id) * FROM paged_products
