WITH keyed(rule, key_value) AS (
    SELECT 'tenant.tenant_key', tenant_key FROM tenant
    UNION ALL SELECT 'shop_customer.email', email FROM shop_customer
    UNION ALL SELECT 'shop_customer.email_normalised',
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FROM shop_customer
    UNION ALL SELECT 'product.sku', sku FROM product
    UNION ALL SELECT 'order_item.order_product', order_id || '|' || product_id FROM order_item
    UNION ALL SELECT 'idempotency_ledger.request_key', tenant_id || '|' || idempotency_key
        FROM idempotency_ledger
    UNION ALL SELECT 'outbox_event.event_id', event_id FROM outbox_event
    UNION ALL SELECT 'order_command.command_id', command_id::VARCHAR FROM order_command
    UNION ALL SELECT 'order_change.change_id', change_id::VARCHAR FROM order_change
    UNION ALL SELECT 'price_change.change_id', change_id::VARCHAR FROM price_change
)
SELECT rule, key_value, count(key_value) AS row_count FROM keyed GROUP BY ALL HAVING row_count > 1
