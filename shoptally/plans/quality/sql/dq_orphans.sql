WITH mention(table_name, column_name, missing_id) AS (
    SELECT 'shop_customer', 'tenant_id', tenant_id FROM shop_customer
    UNION ALL SELECT 'product', 'tenant_id', tenant_id FROM product
    UNION ALL SELECT 'sales_order', 'tenant_id', tenant_id FROM sales_order
    UNION ALL SELECT 'outbox_event', 'tenant_id', tenant_id FROM outbox_event
    UNION ALL SELECT 'idempotency_ledger', 'tenant_id', tenant_id FROM idempotency_ledger
    UNION ALL SELECT 'sales_order', 'customer_id', customer_id FROM sales_order
    UNION ALL SELECT 'order_item', 'order_id', order_id FROM order_item
    UNION ALL SELECT 'payment', 'order_id', order_id FROM payment
    UNION ALL SELECT 'stock_movement', 'order_id', order_id FROM stock_movement
    UNION ALL SELECT 'order_item', 'product_id', product_id FROM order_item
    UNION ALL SELECT 'stock_movement', 'product_id', product_id FROM stock_movement
    UNION ALL SELECT 'price_change', 'product_id', product_id FROM price_change
),
parent(column_name, missing_id) AS (
    SELECT 'tenant_id', tenant_id FROM tenant
    UNION ALL SELECT 'customer_id', customer_id FROM shop_customer
    UNION ALL SELECT 'order_id', order_id FROM sales_order
    UNION ALL SELECT 'product_id', product_id FROM product
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM mention ANTI JOIN parent USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
