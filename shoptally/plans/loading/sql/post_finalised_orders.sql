WITH sold_line AS (
    SELECT product_id, quantity
    FROM order_item JOIN sales_order USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
)
SELECT product_id, stock_quantity::BIGINT AS stock_before,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, count(quantity) AS movements,
    stock_before - units_sold AS stock_after, stock_after < 0 AS overdrawn
FROM product LEFT JOIN sold_line USING (product_id)
GROUP BY product_id, stock_quantity
