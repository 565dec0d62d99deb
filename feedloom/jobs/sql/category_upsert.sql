-- uses: last_nodes
SELECT shop_id, variant_id, node_id, coalesce(to_json(node)::VARCHAR, 'null') AS taxonomy_node FROM last_nodes
