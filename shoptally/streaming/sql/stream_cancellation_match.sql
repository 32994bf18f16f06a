SELECT DISTINCT created.event_id AS created_event_id, cancelled.event_id AS cancelled_event_id,
    tenant_id, aggregate_id, created.occurred_at AS created_at, cancelled.occurred_at AS cancelled_at
FROM outbox_event AS created
    JOIN outbox_event AS cancelled USING (tenant_id, aggregate_type, aggregate_id)
WHERE created.event_type = 'OrderCreated' AND cancelled.event_type = 'OrderCancelled'
    AND cancelled.occurred_at BETWEEN created.occurred_at AND created.occurred_at + INTERVAL 24 HOURS
