SELECT tenant_id, event_type, count(processed_at) AS processed,
    count(*) FILTER (processed_at IS NULL AND retry_count < 10) AS pending,
    count(*) FILTER (processed_at IS NULL AND retry_count >= 10) AS dead,
    min(occurred_at) FILTER (processed_at IS NULL AND retry_count < 10) AS oldest_pending_at,
    avg(epoch_us(processed_at) - epoch_us(occurred_at)) / 1e6 AS mean_delay_seconds
FROM (SELECT DISTINCT * FROM outbox_event)
GROUP BY ALL
