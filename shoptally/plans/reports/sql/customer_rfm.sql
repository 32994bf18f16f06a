WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
buyer AS (
    SELECT customer_id, full_name, (DATE '2026-08-31' - max(sold_at)::DATE)::INT AS recency_days,
        count(*) AS frequency, sum(net)::DECIMAL(19, 4) AS monetary
    FROM sale JOIN shop_customer USING (customer_id)
    GROUP BY ALL
)
SELECT *,
    ntile(5) OVER (ORDER BY recency_days DESC, customer_id)::INT AS recency_score,
    ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS frequency_score,
    ntile(5) OVER (ORDER BY monetary, customer_id)::INT AS monetary_score
FROM buyer
