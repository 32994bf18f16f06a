WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
buyer AS (
    SELECT customer_id, full_name, count(*) AS orders, sum(net)::DOUBLE / count(*) AS avg_ticket,
        sum(net)::DECIMAL(19, 4) AS revenue,
        (max(sold_at)::DATE - min(sold_at)::DATE + 1)::INT AS active_days
    FROM sale JOIN shop_customer USING (customer_id)
    GROUP BY ALL
)
SELECT *, (365 * revenue)::DOUBLE / active_days AS estimated_annual_clv,
    percent_rank() OVER (ORDER BY revenue) AS revenue_percentile
FROM buyer
