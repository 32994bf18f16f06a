WITH declared(column_name, max_allowed, required) AS (
    VALUES
        ('tenant.legal_name', 160, true),
        ('shop_customer.full_name', 150, true),
        ('shop_customer.email', 254, true),
        ('shop_customer.document_number', 20, false),
        ('product.sku', 40, true),
        ('product.name', 160, true),
        ('sales_order.notes', 500, false),
        ('payment.external_reference', 100, false),
        ('stock_movement.reason', 200, false),
        ('outbox_event.aggregate_type', 60, true),
        ('outbox_event.aggregate_id', 100, true),
        ('outbox_event.event_type', 120, true),
        ('outbox_event.last_error', 1000, false)
),
stored(source, text) AS (
    SELECT 'tenant.legal_name', legal_name FROM tenant
    UNION ALL SELECT 'shop_customer.full_name', full_name FROM shop_customer
    UNION ALL SELECT 'shop_customer.email', email FROM shop_customer
    UNION ALL SELECT 'shop_customer.document_number', document_number FROM shop_customer
    UNION ALL SELECT 'product.sku', sku FROM product
    UNION ALL SELECT 'product.name', name FROM product
    UNION ALL SELECT 'sales_order.notes', notes FROM sales_order
    UNION ALL SELECT 'payment.external_reference', external_reference FROM payment
    UNION ALL SELECT 'stock_movement.reason', reason FROM stock_movement
    UNION ALL SELECT 'outbox_event.aggregate_type', aggregate_type FROM outbox_event
    UNION ALL SELECT 'outbox_event.aggregate_id', aggregate_id FROM outbox_event
    UNION ALL SELECT 'outbox_event.event_type', event_type FROM outbox_event
    UNION ALL SELECT 'outbox_event.last_error', last_error FROM outbox_event
)
SELECT column_name, max_allowed, count(source) - count(text) AS nulls,
    count(*) FILTER (length(text) > max_allowed) AS too_long, max(length(text))::INT AS max_length,
    too_long = 0 AND NOT (required AND count(text) < count(source)) AS passed
FROM declared LEFT JOIN stored ON source = column_name
GROUP BY column_name, max_allowed, required
