SELECT product_id, sku, name, sum(quantity * order_item.unit_price)::DECIMAL(19, 4) AS revenue,
    sum(quantity)::BIGINT AS units
FROM sales_order JOIN order_item USING (order_id) JOIN product USING (product_id)
WHERE status IN ('PAID', 'SHIPPED')
GROUP BY ALL
