WITH owned(table_name, row_id, tenant_id) AS (
    SELECT 'shop_customer', customer_id, tenant_id FROM shop_customer
    UNION ALL SELECT 'product', product_id, tenant_id FROM product
    UNION ALL SELECT 'sales_order', order_id, tenant_id FROM sales_order
    UNION ALL SELECT 'order_item', order_item_id, tenant_id
        FROM order_item JOIN sales_order USING (order_id)
    UNION ALL SELECT 'payment', payment_id, tenant_id FROM payment JOIN sales_order USING (order_id)
    UNION ALL SELECT 'stock_movement', movement_id, tenant_id
        FROM stock_movement JOIN product USING (product_id)
)
SELECT * FROM owned WHERE tenant_id = (SELECT min(tenant_id) FROM tenant WHERE is_active)
