WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
known_sale AS (SELECT * FROM sale SEMI JOIN shop_customer USING (customer_id)),
known_line AS (
    SELECT product_id, date_trunc('month', sold_at) AS month, quantity * unit_price AS amount
    FROM sale JOIN order_item USING (order_id) SEMI JOIN product USING (product_id)
),
visit AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date AT TIME ZONE 'UTC') AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM sales_order
    WHERE status IN ('PAID', 'SHIPPED')
),
manifest(report, row_count, total) AS (
    SELECT 'monthly_sales', count(DISTINCT date_trunc('month', sold_at)), sum(net) FROM sale
    UNION ALL SELECT 'daily_sales', count(DISTINCT (sold_at::DATE, tenant_id)), sum(net) FROM sale
    UNION ALL SELECT 'customer_rfm', count(DISTINCT customer_id), sum(net) FROM known_sale
    UNION ALL SELECT 'customer_clv', count(DISTINCT customer_id), sum(net) FROM known_sale
    UNION ALL SELECT 'product_month_ranking', count(DISTINCT (month, product_id)), sum(amount)
        FROM known_line
    UNION ALL SELECT 'abc_classes', count(DISTINCT product_id), sum(amount) FROM known_line
    UNION ALL SELECT 'cohort_retention', count(DISTINCT (cohort, month)), count(*) FROM visit
    UNION ALL SELECT 'stock_cover', count(*), sum(stock_quantity)::BIGINT FROM product
)
SELECT report, row_count, coalesce(total, 0)::DECIMAL(19, 4) AS control_total FROM manifest
