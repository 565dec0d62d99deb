-- uses: products
SELECT shop_id, product_id, concat(p ->> 'title') AS parent_title, concat(p ->> 'descriptionHtml') AS description,
    concat(p ->> 'vendor') AS brand, concat(p ->> 'productType') AS product_type,
    concat(array_to_string(tags, ', ')) AS tags,
    if(published_at IS NULL, 'unpublished', 'published') AS published_status,
    concat(media[1].src) AS image_link,
    concat(array_to_string([m.src FOR m IN media IF m.src != ''], ',')) AS additional_image_link,
    concat(to_json(publications)) AS publications
FROM products
