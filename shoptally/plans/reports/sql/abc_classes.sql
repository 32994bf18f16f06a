WITH seller AS (
    SELECT product_id, sku, name, sum(quantity * order_item.unit_price)::DECIMAL(19, 4) AS revenue,
        sum(quantity)::BIGINT AS units, nullif(sum(revenue) OVER (), 0) AS total,
        sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS reached
    FROM sales_order JOIN order_item USING (order_id) JOIN product USING (product_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY product_id, sku, name
)
SELECT product_id, sku, name, revenue, units, reached::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN sign(total) * (100 * reached - 80 * total) <= 0 THEN 'A'
        WHEN sign(total) * (100 * reached - 95 * total) <= 0 THEN 'B' ELSE 'C' END AS abc_class
FROM seller
