WITH last_change AS (
    SELECT * FROM order_change
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM sales_order ANTI JOIN last_change USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM last_change WHERE NOT is_deleted
),
billed AS (
    SELECT order_id, sum(quantity * unit_price) AS gross, sum(quantity) AS units
    FROM order_item
    GROUP BY ALL
),
both_loads AS (
    SELECT *, false AS is_refreshed FROM sales_order
    UNION ALL BY NAME
    SELECT *, true AS is_refreshed FROM merged
),
day AS (
    SELECT is_refreshed, (order_date AT TIME ZONE 'UTC')::DATE AS snapshot_date, tenant_id,
        sum(gross)::DECIMAL(19, 4) AS gross_revenue,
        sum(discount_amount)::DECIMAL(19, 4) AS discount_amount,
        sum(gross - discount_amount)::DECIMAL(19, 4) AS net_revenue,
        count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(units)::BIGINT AS units
    FROM both_loads JOIN billed USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
)
SELECT * EXCLUDE (is_refreshed),
    if(is_refreshed, TIMESTAMPTZ '2026-09-07 00:00:00+00', TIMESTAMPTZ '2026-08-31 00:00:00+00')
        AS loaded_at
FROM day
WHERE is_refreshed = (snapshot_date BETWEEN DATE '2026-07-01' AND DATE '2026-08-30')
