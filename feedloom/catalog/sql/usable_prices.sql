-- The price lines that are one JSON object with an id.
WITH parsed AS (SELECT DISTINCT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS j FROM price_lines)
SELECT shop_id, country, file_id, line_no, string_split(j ->> 'id', '/')[-1] AS id,
    from_json(j -> 'contextualPricing', '{"price": {"amount": "VARCHAR", "currencyCode": "VARCHAR"}}') AS pricing
FROM parsed WHERE (j ->> 'id') != ''
