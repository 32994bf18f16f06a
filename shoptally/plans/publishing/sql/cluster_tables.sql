SELECT 'shop_customer' AS table_name, count(*) AS row_count FROM shop_customer
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'sales_order', count(*) FROM sales_order
UNION ALL SELECT 'order_item', count(*) FROM order_item
UNION ALL SELECT 'payment', count(*) FROM payment
UNION ALL SELECT 'stock_movement', count(*) FROM stock_movement
UNION ALL SELECT 'outbox_event', count(*) FROM outbox_event
