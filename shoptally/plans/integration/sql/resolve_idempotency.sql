WITH call AS (
    SELECT DISTINCT command_id, requested_at, tenant_id, idempotency_key, request_hash,
        tenant_id IS NOT NULL AND idempotency_key IS NOT NULL AND request_hash IS NOT NULL AS has_key
    FROM order_command
    WHERE operation = 'CREATE_ORDER'
),
held AS (
    SELECT call.*, resource_id,
        if(expires_at IS NULL, first(command_id) OVER uses, NULL) AS first_command_id,
        coalesce(expires_at, first(requested_at) OVER uses + INTERVAL 24 HOURS) AS held_until,
        coalesce(idempotency_ledger.request_hash, first(call.request_hash) OVER uses) AS held_hash
    FROM call LEFT JOIN (SELECT DISTINCT * FROM idempotency_ledger) AS idempotency_ledger
        USING (tenant_id, idempotency_key)
    WHERE has_key
    WINDOW uses AS (PARTITION BY tenant_id, idempotency_key ORDER BY requested_at, command_id)
)
SELECT command_id,
    CASE WHEN command_id = first_command_id THEN 'FIRST'
        WHEN requested_at >= held_until THEN 'EXPIRED'
        WHEN request_hash = held_hash THEN 'REPLAYED'
        ELSE 'CONFLICT' END AS outcome,
    first_command_id, resource_id
FROM held
UNION ALL
SELECT command_id, 'NO_KEY', NULL, NULL FROM call WHERE NOT has_key
