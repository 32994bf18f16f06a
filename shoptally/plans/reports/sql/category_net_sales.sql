WITH sold_line AS (
    SELECT order_id, product_id, quantity, quantity * unit_price AS amount,
        date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month_start,
        discount_amount::DOUBLE / count(*) OVER (PARTITION BY order_id) AS discount_share
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
)
SELECT month_start, category_id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
    sum(amount)::DECIMAL(19, 4) AS gross_revenue,
    sum(amount)::DOUBLE - sum(discount_share) AS net_revenue
FROM sold_line JOIN product USING (product_id)
GROUP BY ALL
