WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
buyer AS (
    SELECT customer_id, sum(net) AS revenue, sum(sum(net)) OVER () AS total,
        sum(sum(net)) OVER (ORDER BY sum(net) DESC, customer_id) AS reached
    FROM sale
    GROUP BY customer_id
)
SELECT customer_id, full_name, revenue::DECIMAL(19, 4) AS revenue,
    reached::DOUBLE / total::DOUBLE AS cumulative_share
FROM buyer JOIN shop_customer USING (customer_id)
WHERE sign(total) * (5 * (reached - revenue) - 4 * total) < 0
