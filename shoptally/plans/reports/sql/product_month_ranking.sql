SELECT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month_start, product_id, sku,
    name, sum(quantity)::BIGINT AS units,
    sum(quantity * order_item.unit_price)::DECIMAL(19, 4) AS revenue,
    dense_rank() OVER (rivals ORDER BY revenue DESC)::INT AS revenue_rank,
    revenue::DOUBLE / nullif(sum(revenue) OVER rivals, 0)::DOUBLE AS revenue_share,
    lag(revenue) OVER past AS previous_revenue,
    (revenue - previous_revenue)::DOUBLE / nullif(previous_revenue, 0)::DOUBLE AS mom_growth
FROM sales_order JOIN order_item USING (order_id) JOIN product USING (product_id)
WHERE status IN ('PAID', 'SHIPPED')
GROUP BY month_start, product_id, sku, name
WINDOW rivals AS (PARTITION BY month_start), past AS (PARTITION BY product_id ORDER BY month_start)
