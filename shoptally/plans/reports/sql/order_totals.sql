SELECT order_id, tenant_id, customer_id, order_date,
    sum(quantity * unit_price)::DECIMAL(19, 4) AS gross_amount, discount_amount,
    (gross_amount - discount_amount)::DECIMAL(19, 4) AS net_amount,
    sum(quantity)::BIGINT AS units, count(*) AS item_count
FROM sales_order JOIN order_item USING (order_id)
WHERE status IN ('PAID', 'SHIPPED')
GROUP BY order_id, tenant_id, customer_id, order_date, discount_amount
