SELECT 55001 AS code, sales_order.tenant_id, order_id::VARCHAR AS entity
FROM sales_order JOIN shop_customer USING (customer_id)
WHERE sales_order.tenant_id <> shop_customer.tenant_id
UNION
SELECT 55002, tenant_id, idempotency_key
FROM idempotency_ledger
QUALIFY count(*) OVER (PARTITION BY tenant_id, idempotency_key) > 1
UNION
SELECT 55003, tenant_id, event_id
FROM outbox_event
WHERE retry_count < 0 OR NOT (json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*[\[{]'))
