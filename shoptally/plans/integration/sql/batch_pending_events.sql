WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY occurred_at, event_id) - 1 AS ahead
    FROM (SELECT DISTINCT * FROM outbox_event WHERE processed_at IS NULL AND retry_count < 10)
)
SELECT event_id, tenant_id, ahead // 100 + 1 AS batch_number,
    (ahead % 100 + 1)::INT AS batch_position, retry_count + 1 AS retry_count
FROM queue
