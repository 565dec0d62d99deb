-- uses: attributes
SELECT shop_id, owner_type, owner_id, to_json(list(
    {'key': key, 'value': value, 'namespace': namespace, 'description': description}
    ORDER BY file_id DESC, line_no DESC
))::VARCHAR AS meta
FROM attributes GROUP BY ALL
