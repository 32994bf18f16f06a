SELECT DISTINCT event_id, tenant_id, event_type,
    if(retry_count < 10 AND json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*[\[{]'),
        'DELIVERED', 'DEAD') AS state,
    if(state = 'DELIVERED', retry_count + 1, greatest(retry_count, 10)) AS retry_count
FROM outbox_event
WHERE processed_at IS NULL
