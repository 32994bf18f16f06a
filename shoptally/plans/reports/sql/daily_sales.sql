WITH billed AS (
    SELECT order_id, sum(quantity * unit_price) AS gross, sum(quantity) AS units
    FROM order_item
    GROUP BY ALL
)
SELECT (order_date AT TIME ZONE 'UTC')::DATE AS snapshot_date, tenant_id,
    sum(gross)::DECIMAL(19, 4) AS gross_revenue,
    sum(discount_amount)::DECIMAL(19, 4) AS discount_amount,
    sum(gross - discount_amount)::DECIMAL(19, 4) AS net_revenue,
    count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(units)::BIGINT AS units
FROM sales_order JOIN billed USING (order_id)
WHERE status IN ('PAID', 'SHIPPED')
GROUP BY ALL
