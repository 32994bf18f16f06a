WITH cancelled AS (
    SELECT order_id
    FROM sales_order
        SEMI JOIN (FROM order_command WHERE operation = 'CANCEL_ORDER') USING (order_id, tenant_id)
    WHERE status NOT IN ('SHIPPED', 'CANCELLED')
)
SELECT product_id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_returned,
    stock_quantity::BIGINT AS stock_before, stock_before + units_returned AS stock_after
FROM cancelled JOIN order_item USING (order_id) JOIN product USING (product_id)
GROUP BY product_id, stock_quantity
