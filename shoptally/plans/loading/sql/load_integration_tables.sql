SELECT 'outbox_event' AS table_name, tenant_id, event_id AS row_key, count(*) AS copies,
    CASE WHEN length(aggregate_type) > 60 OR length(aggregate_id) > 100 OR length(event_type) > 120
            OR length(last_error) > 1000 THEN 'TOO_LONG'
        WHEN NOT (json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*[\[{]'))
            THEN 'BAD_JSON'
        WHEN retry_count < 0 THEN 'BAD_VALUE'
        WHEN tenant.tenant_id IS NULL THEN 'NO_PARENT' ELSE 'LOADED' END AS verdict
FROM outbox_event LEFT JOIN tenant USING (tenant_id)
GROUP BY ALL
UNION ALL
SELECT 'idempotency_ledger', tenant_id, idempotency_key, count(*),
    CASE WHEN length(operation) > 80 OR length(resource_id) > 100 THEN 'TOO_LONG'
        WHEN expires_at <= idempotency_ledger.created_at THEN 'BAD_VALUE'
        WHEN tenant.tenant_id IS NULL THEN 'NO_PARENT' ELSE 'LOADED' END
FROM idempotency_ledger LEFT JOIN tenant USING (tenant_id)
GROUP BY ALL
