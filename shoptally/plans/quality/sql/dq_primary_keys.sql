WITH counted(table_name, checked, distinct_keys) AS (
    SELECT 'tenant', count(*), count(DISTINCT tenant_id) FROM tenant
    UNION ALL SELECT 'shop_customer', count(*), count(DISTINCT customer_id) FROM shop_customer
    UNION ALL SELECT 'product', count(*), count(DISTINCT product_id) FROM product
    UNION ALL SELECT 'sales_order', count(*), count(DISTINCT order_id) FROM sales_order
    UNION ALL SELECT 'order_item', count(*), count(DISTINCT order_item_id) FROM order_item
    UNION ALL SELECT 'payment', count(*), count(DISTINCT payment_id) FROM payment
    UNION ALL SELECT 'stock_movement', count(*), count(DISTINCT movement_id) FROM stock_movement
    UNION ALL SELECT 'outbox_event', count(*), count(DISTINCT event_id) FROM outbox_event
    UNION ALL SELECT 'idempotency_ledger', count(*), count(DISTINCT (tenant_id, idempotency_key))
        FROM idempotency_ledger
)
SELECT *, checked = distinct_keys AS passed FROM counted
