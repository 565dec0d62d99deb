-- uses: products, variant_cells
WITH offered AS (
    SELECT shop_id, product_id, count(*) AS variants,
        translate(regexp_replace(color, '^[[:space:]]+|[[:space:]]+$', '', 'g'), @ascii_case) AS name
    FROM variant_cells WHERE lead = 'products' GROUP BY ALL
),
tried AS (
    SELECT shop_id, name AS color, coalesce(variants, 0) AS variants,
        len([m FOR m IN media IF m.src != '' AND contains(translate(m.alt_text, @ascii_case), name)]) AS pictures
    FROM (SELECT DISTINCT shop_id, name FROM offered WHERE name != '')
    JOIN products USING (shop_id)
    LEFT JOIN offered USING (shop_id, product_id, name)
)
SELECT shop_id, color, sum(variants)::BIGINT AS variant_count, count(*) FILTER (variants > 0) AS product_count,
    count(*) FILTER (variants > 0 AND pictures > 0) AS pictured_products,
    sum(if(variants > 0, pictures, 0))::BIGINT AS matched_pictures,
    sum(if(variants > 0, 0, pictures))::BIGINT AS stray_pictures
FROM tried GROUP BY ALL
