WITH billed AS (SELECT order_id, sum(quantity * unit_price) AS gross FROM order_item GROUP BY ALL),
received AS (SELECT order_id, sum(amount) AS cash, count(*) AS bookings FROM payment GROUP BY ALL),
account AS (
    SELECT sales_order.*, gross - discount_amount AS due, coalesce(cash, 0) AS paid,
        coalesce(bookings, 0) AS payments
    FROM sales_order LEFT JOIN billed USING (order_id) LEFT JOIN received USING (order_id)
)
SELECT 51001 AS code, customer_id AS entity_id
FROM shop_customer
QUALIFY count(email) OVER (PARTITION BY email) > 1
UNION ALL SELECT 51002, product_id FROM product WHERE stock_quantity < 0 OR unit_price <= 0
UNION ALL SELECT 51003, order_id FROM account WHERE paid > due
UNION ALL SELECT 51004, order_id FROM order_item
    GROUP BY order_id HAVING count(DISTINCT product_id) < count(*)
UNION ALL SELECT 51005, order_id FROM account WHERE status IN ('PAID', 'SHIPPED') AND payments = 0
