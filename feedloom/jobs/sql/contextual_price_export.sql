-- uses: usable_prices
SELECT shop_id, country, file_id, line_no, id, coalesce(to_json(pricing)::VARCHAR, 'null') AS contextual_price
FROM usable_prices
