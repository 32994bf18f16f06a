WITH billed AS (SELECT order_id, sum(quantity * unit_price) AS gross FROM order_item GROUP BY ALL),
received AS (SELECT order_id, sum(amount) AS cash, count(*) AS bookings FROM payment GROUP BY ALL),
account AS (
    SELECT sales_order.*, gross - discount_amount AS due, coalesce(cash, 0) AS paid,
        coalesce(bookings, 0) AS payments
    FROM sales_order LEFT JOIN billed USING (order_id) LEFT JOIN received USING (order_id)
)
SELECT tenant_id,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
        ELSE '0-30' END AS age_band,
    count(*) AS orders, count(DISTINCT customer_id) AS customers,
    sum(due - paid)::DECIMAL(19, 4) AS open_amount, min(order_date) AS oldest_order_at
FROM (SELECT *, DATE '2026-08-31' - (order_date AT TIME ZONE 'UTC')::DATE AS age FROM account)
WHERE status <> 'CANCELLED' AND due > paid
GROUP BY ALL
