WITH counted(rule, checked, violations) AS (
    SELECT 'tenant.plan_code', count(*),
        count(*) FILTER (NOT plan_code IN ('STARTER', 'PRO', 'ENTERPRISE')) FROM tenant
    UNION ALL SELECT 'product.unit_price', count(*),
        count(*) FILTER (NOT unit_price > 0) FROM product
    UNION ALL SELECT 'product.stock_quantity', count(*),
        count(*) FILTER (NOT stock_quantity >= 0) FROM product
    UNION ALL SELECT 'product.reorder_level', count(*),
        count(*) FILTER (NOT reorder_level >= 0) FROM product
    UNION ALL SELECT 'sales_order.status', count(*),
        count(*) FILTER (NOT status IN ('PENDING', 'PAID', 'SHIPPED', 'CANCELLED')) FROM sales_order
    UNION ALL SELECT 'sales_order.discount_amount', count(*),
        count(*) FILTER (NOT discount_amount >= 0) FROM sales_order
    UNION ALL SELECT 'order_item.quantity', count(*),
        count(*) FILTER (NOT quantity > 0) FROM order_item
    UNION ALL SELECT 'order_item.unit_price', count(*),
        count(*) FILTER (NOT unit_price > 0) FROM order_item
    UNION ALL SELECT 'payment.amount', count(*),
        count(*) FILTER (NOT amount > 0) FROM payment
    UNION ALL SELECT 'payment.method', count(*),
        count(*) FILTER (NOT method IN ('PIX', 'CARD', 'BOLETO', 'TRANSFER')) FROM payment
    UNION ALL SELECT 'stock_movement.movement_type', count(*),
        count(*) FILTER (NOT movement_type IN ('IN', 'OUT')) FROM stock_movement
    UNION ALL SELECT 'stock_movement.quantity', count(*),
        count(*) FILTER (NOT quantity > 0) FROM stock_movement
    UNION ALL SELECT 'price_change.price', count(*),
        count(*) FILTER (NOT price > 0) FROM price_change
    UNION ALL SELECT 'outbox_event.retry_count', count(*),
        count(*) FILTER (NOT retry_count >= 0) FROM outbox_event
    UNION ALL SELECT 'idempotency_ledger.expires_at', count(*),
        count(*) FILTER (NOT expires_at > created_at) FROM idempotency_ledger
)
SELECT *, violations = 0 AS passed FROM counted
