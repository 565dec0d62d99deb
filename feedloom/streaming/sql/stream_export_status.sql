WITH deciding AS (
    FROM export_polls WHERE status IN ('COMPLETED', 'CANCELING', 'CANCELED', 'EXPIRED', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY shop_id, file_id ORDER BY polled_at) = 1
),
exports AS (
    SELECT shop_id, file_id, min(polled_at) AS started_at, count(DISTINCT polled_at) AS poll_count
    FROM export_polls GROUP BY ALL
)
SELECT shop_id, file_id,
    CASE
        WHEN status IS NULL THEN 'running'
        WHEN status = 'COMPLETED' THEN 'ready'
        ELSE if(status LIKE 'CANCEL%', 'canceled', 'failed')
    END AS outcome,
    started_at, polled_at AS ended_at, object_count, error_code, poll_count
FROM exports LEFT JOIN deciding USING (shop_id, file_id)
