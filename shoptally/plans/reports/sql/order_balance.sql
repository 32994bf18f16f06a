WITH billed AS (SELECT order_id, sum(quantity * unit_price) AS gross FROM order_item GROUP BY ALL),
received AS (SELECT order_id, sum(amount) AS cash, count(*) AS bookings FROM payment GROUP BY ALL),
account AS (
    SELECT sales_order.*, gross - discount_amount AS due, coalesce(cash, 0) AS paid,
        coalesce(bookings, 0) AS payments
    FROM sales_order LEFT JOIN billed USING (order_id) LEFT JOIN received USING (order_id)
)
SELECT order_id, tenant_id, status, due::DECIMAL(19, 4) AS due, paid::DECIMAL(19, 4) AS paid,
    payments, (due - paid)::DECIMAL(19, 4) AS outstanding
FROM account
WHERE status <> 'CANCELLED'
