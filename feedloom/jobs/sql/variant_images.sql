-- uses: variant_cells
SELECT shop_id, variant_id, image_link, additional_variant_image_link FROM variant_cells WHERE lead = 'products'
