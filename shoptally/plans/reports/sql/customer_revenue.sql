WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
)
SELECT customer_id, count(*) AS orders, sum(net)::DECIMAL(19, 4) AS revenue,
    min(sold_at) AT TIME ZONE 'UTC' AS first_sale_at, max(sold_at) AT TIME ZONE 'UTC' AS last_sale_at
FROM sale
GROUP BY ALL
