WITH checked_order AS (
    SELECT order_id,
        CASE WHEN length(notes) > 500 THEN 'TOO_LONG'
            WHEN status NOT IN ('PENDING', 'PAID', 'SHIPPED', 'CANCELLED') OR discount_amount < 0
                THEN 'BAD_VALUE'
            WHEN tenant_id NOT IN (SELECT tenant_id FROM tenant)
                OR customer_id NOT IN (SELECT customer_id FROM shop_customer)
                THEN 'NO_PARENT' END AS fault
    FROM sales_order
),
checked_line AS (
    SELECT *,
        CASE WHEN quantity <= 0 OR unit_price <= 0 THEN 'BAD_VALUE'
            WHEN order_id NOT IN (SELECT order_id FROM checked_order WHERE fault IS NULL)
                OR product_id NOT IN (SELECT product_id FROM product)
                THEN 'NO_PARENT' END AS fault
    FROM order_item
)
SELECT 'sales_order' AS table_name, order_id AS row_id, fault AS reason
FROM checked_order
WHERE fault IS NOT NULL
UNION ALL
SELECT 'order_item', order_item_id, coalesce(fault, 'DUPLICATE')
FROM checked_line
QUALIFY fault IS NOT NULL
    OR order_item_id > min(order_item_id) OVER (PARTITION BY fault, order_id, product_id)
