WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
)
SELECT order_id, (sold_at + INTERVAL 30 MINUTES) AT TIME ZONE 'UTC' AS paid_at,
    net::DECIMAL(19, 4) AS amount, if(order_id % 2 = 0, 'CARD', 'PIX') AS method,
    'PAY-' || order_id AS external_reference
FROM sale
WHERE net > 0
