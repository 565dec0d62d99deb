-- uses: request_validation, request_settings, stream_export_status
WITH asked AS (
    SELECT request_id, unnest(string_split(nullif(modules, ''), ',')) AS module, shop_id, requested_at
    FROM requests JOIN request_validation USING (request_id) JOIN request_settings USING (request_id)
    WHERE valid AND shop_id IS NOT NULL AND request_type IS DISTINCT FROM 'list'
),
ready AS (
    SELECT DISTINCT shop_id, file_id, ended_at, data_type
    FROM stream_export_status JOIN export_polls USING (shop_id, file_id)
    WHERE outcome = 'ready' AND polled_at = ended_at
)
SELECT request_id, module, asked.shop_id, file_id, ended_at AS ready_at,
    (epoch_us(requested_at) - epoch_us(ended_at)) // 1000000 AS age_seconds
FROM asked LEFT JOIN ready ON asked.shop_id = ready.shop_id AND module = data_type AND ended_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id, module ORDER BY ended_at DESC, file_id DESC) = 1
