WITH billed AS (SELECT order_id, sum(quantity * unit_price) AS gross FROM order_item GROUP BY ALL),
received AS (SELECT order_id, sum(amount) AS cash, count(*) AS bookings FROM payment GROUP BY ALL),
account AS (
    SELECT sales_order.*, gross - discount_amount AS due, coalesce(cash, 0) AS paid,
        coalesce(bookings, 0) AS payments
    FROM sales_order LEFT JOIN billed USING (order_id) LEFT JOIN received USING (order_id)
),
activity AS (
    SELECT customer_id, count(*) FILTER (status = 'CANCELLED') AS cancelled, sum(paid) AS paid,
        count(*) FILTER (is_sale) AS sales, sum(due) FILTER (is_sale) AS net,
        min(order_date) FILTER (is_sale) AS first_sale_at,
        max(order_date) FILTER (is_sale) AS last_sale_at
    FROM (SELECT *, status IN ('PAID', 'SHIPPED') AND due IS NOT NULL AS is_sale FROM account)
    GROUP BY ALL
),
favourite AS (
    SELECT customer_id, product_id AS top_product_id
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY customer_id, product_id
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY sum(quantity * unit_price) DESC, product_id) = 1
)
SELECT customer_id, tenant_id, sales IS NOT NULL AS has_ordered,
    coalesce(cancelled, 0) AS cancelled_orders, coalesce(paid, 0)::DECIMAL(19, 4) AS paid_total,
    coalesce(sales, 0) AS finalised_orders, coalesce(net, 0)::DECIMAL(19, 4) AS net_revenue,
    date_trunc('month', first_sale_at AT TIME ZONE 'UTC')::DATE AS cohort_month, last_sale_at,
    top_product_id
FROM shop_customer LEFT JOIN activity USING (customer_id) LEFT JOIN favourite USING (customer_id)
