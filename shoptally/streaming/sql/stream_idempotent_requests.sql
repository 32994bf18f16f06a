WITH RECURSIVE call AS (
    SELECT DISTINCT command_id, requested_at, tenant_id, idempotency_key, request_hash,
        dense_rank() OVER (PARTITION BY tenant_id, idempotency_key ORDER BY requested_at, command_id)
            AS turn
    FROM order_command
    WHERE operation = 'CREATE_ORDER' AND tenant_id IS NOT NULL AND idempotency_key IS NOT NULL
        AND request_hash IS NOT NULL
),
walk AS (
    SELECT tenant_id, idempotency_key, turn, request_hash, call AS holder FROM call WHERE turn = 1
    UNION ALL
    SELECT tenant_id, idempotency_key, call.turn, call.request_hash,
        if(requested_at < holder.requested_at + INTERVAL 24 HOURS, holder, call)
    FROM walk JOIN call USING (tenant_id, idempotency_key)
    WHERE call.turn = walk.turn + 1
)
SELECT holder.command_id, tenant_id, idempotency_key,
    count(*) FILTER (request_hash = holder.request_hash) - 1 AS replays,
    count(*) FILTER (request_hash <> holder.request_hash) AS conflicts
FROM walk
GROUP BY ALL
