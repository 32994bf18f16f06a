SELECT order_item_id, order_id, product_id, (quantity * unit_price)::DECIMAL(19, 4) AS line_total,
    discount_amount::DOUBLE / count(*) OVER (PARTITION BY order_id) AS discount_share,
    line_total::DOUBLE - discount_share AS net_amount
FROM sales_order JOIN order_item USING (order_id)
WHERE status IN ('PAID', 'SHIPPED')
