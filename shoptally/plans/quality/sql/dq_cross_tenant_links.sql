WITH linked(link, order_text, other_tenant_id) AS (
    SELECT 'CUSTOMER', order_id::VARCHAR, shop_customer.tenant_id
    FROM sales_order JOIN shop_customer USING (customer_id)
    UNION ALL
    SELECT 'LINE', order_id::VARCHAR, tenant_id FROM order_item JOIN product USING (product_id)
    UNION ALL
    SELECT 'MOVEMENT', order_id::VARCHAR, tenant_id
    FROM stock_movement JOIN product USING (product_id)
    UNION ALL
    SELECT 'EVENT', aggregate_id, tenant_id
    FROM (SELECT DISTINCT * FROM outbox_event WHERE aggregate_type = 'Order')
)
SELECT link, order_id, other_tenant_id, tenant_id AS order_tenant_id, count(*) AS links
FROM sales_order JOIN linked ON order_text = order_id::VARCHAR
WHERE other_tenant_id <> tenant_id
GROUP BY ALL
