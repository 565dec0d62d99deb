-- uses: attributes
SELECT shop_id, column_name, owner_id,
    first(json_object('value', value, 'namespace', namespace, 'description', description) ORDER BY file_id, line_no)
        ::VARCHAR AS cell
FROM attributes GROUP BY ALL
