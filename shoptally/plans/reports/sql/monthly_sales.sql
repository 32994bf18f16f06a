WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
)
SELECT date_trunc('month', sold_at)::DATE AS month_start, count(*) AS orders,
    count(DISTINCT customer_id) AS customers, sum(net)::DECIMAL(19, 4) AS net_revenue,
    sum(units)::BIGINT AS units_sold
FROM sale
GROUP BY ALL
