WITH purchase AS (
    SELECT customer_id, date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales_order
    WHERE status IN ('PAID', 'SHIPPED')
),
cell AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_number,
        count(DISTINCT customer_id) AS active_customers
    FROM purchase
    GROUP BY ALL
)
SELECT *, max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
    -- Rounded half up in whole numbers, as dividing decimals would go through a double.
    ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.0001)::DECIMAL(9, 4)
        AS retention_rate
FROM cell
