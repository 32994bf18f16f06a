SELECT order_id, sales_order.tenant_id, status,
    count(DISTINCT event_id) FILTER (event_type = 'OrderCreated') AS created_events,
    count(DISTINCT event_id) FILTER (event_type = 'OrderCancelled') AS cancelled_events
FROM sales_order
    LEFT JOIN (FROM outbox_event WHERE aggregate_type = 'Order') ON aggregate_id = order_id::VARCHAR
WHERE (order_date AT TIME ZONE 'UTC')
    >= (SELECT (min(occurred_at) AT TIME ZONE 'UTC')::DATE FROM outbox_event)
GROUP BY ALL
HAVING created_events <> 1 OR cancelled_events <> if(status = 'CANCELLED', 1, 0)
