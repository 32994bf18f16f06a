SELECT DISTINCT event_id, tenant_id, aggregate_id, event_type, occurred_at, retry_count, last_error,
    payload
FROM outbox_event
WHERE processed_at IS NULL AND retry_count >= 10
