WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
session(session_name, tenant_id) AS (
    SELECT 'FIRST', min(tenant_id) FROM tenant WHERE is_active
    UNION ALL
    SELECT 'LAST', max(tenant_id) FROM tenant SEMI JOIN sales_order USING (tenant_id) WHERE is_active
)
SELECT session_name, date_trunc('month', sold_at)::DATE AS month_start, tenant_id,
    count(*) AS orders, count(DISTINCT customer_id) AS customers,
    sum(net)::DECIMAL(19, 4) AS net_revenue, sum(units)::BIGINT AS units_sold
FROM session JOIN sale USING (tenant_id)
GROUP BY ALL
