SELECT order_item_id,
    (SELECT coalesce(max(movement_id), 0) FROM stock_movement)
        + row_number() OVER (ORDER BY order_date, order_item_id) AS movement_id,
    product_id, order_id, 'OUT' AS movement_type, quantity, order_date AS occurred_at,
    'Venda confirmada' AS reason
FROM order_item JOIN sales_order USING (order_id) SEMI JOIN product USING (product_id)
WHERE status IN ('PAID', 'SHIPPED') AND quantity > 0
