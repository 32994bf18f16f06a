SELECT event_id, tenant_id, event_type, aggregate_type, aggregate_id, payload,
    retry_count + 1 AS retry_count
FROM (SELECT DISTINCT * FROM outbox_event WHERE processed_at IS NULL AND retry_count < 10)
QUALIFY row_number() OVER (ORDER BY occurred_at, event_id) <= 100
