-- uses: variant_cells
SELECT shop_id, variant_id, link, gmc_transition_id FROM variant_cells WHERE lead = 'products'
