WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
entry AS (
    SELECT tenant_id, sold_at AS booked_at, net, 0 AS amount, NULL AS method, NULL AS status
    FROM sale
    UNION ALL
    SELECT tenant_id, paid_at AT TIME ZONE 'UTC', 0, amount, method, status
    FROM payment JOIN sales_order USING (order_id)
)
SELECT tenant_id, date_trunc('month', booked_at)::DATE AS month_start,
    sum(net)::DECIMAL(19, 4) AS net_revenue,
    sum(amount)::DECIMAL(19, 4) AS cash,
    sum(if(method = 'PIX', amount, 0))::DECIMAL(19, 4) AS pix,
    sum(if(method = 'CARD', amount, 0))::DECIMAL(19, 4) AS card,
    sum(if(method = 'BOLETO', amount, 0))::DECIMAL(19, 4) AS boleto,
    sum(if(method = 'TRANSFER', amount, 0))::DECIMAL(19, 4) AS transfer,
    (cash - pix - card - boleto - transfer)::DECIMAL(19, 4) AS other_methods,
    sum(if(status = 'CANCELLED', amount, 0))::DECIMAL(19, 4) AS cash_on_cancelled,
    sum(net - amount)::DECIMAL(19, 4) AS difference
FROM entry
GROUP BY tenant_id, month_start
