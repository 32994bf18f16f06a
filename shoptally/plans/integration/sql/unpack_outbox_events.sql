WITH event AS (
    SELECT DISTINCT event_id, event_type,
        json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*\{') AS is_object,
        if(is_object, payload, '{}') AS body
    FROM outbox_event
)
SELECT event_id, event_type, is_object,
    if(json_type(body, 'orderId') LIKE '%INT', try_cast(body ->> 'orderId' AS BIGINT), NULL)
        AS order_id,
    if(json_type(body, 'tenantId') LIKE '%INT', try_cast(body ->> 'tenantId' AS BIGINT), NULL)
        AS payload_tenant_id,
    if(json_type(body, 'customerId') LIKE '%INT', try_cast(body ->> 'customerId' AS BIGINT), NULL)
        AS customer_id,
    if(json_type(body, 'reason') = 'VARCHAR', body ->> 'reason', NULL) AS reason,
    if(json_type(body, 'correlationId') = 'VARCHAR', body ->> 'correlationId', NULL)
        AS correlation_id
FROM event
