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
both_states AS (
    SELECT *, false AS is_new FROM sales_order
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM merged
),
day AS (
    SELECT is_new, (order_date AT TIME ZONE 'UTC')::DATE AS snapshot_date, tenant_id,
        sum(gross)::DECIMAL(19, 4) AS gross_revenue,
        sum(discount_amount)::DECIMAL(19, 4) AS discount_amount,
        sum(gross - discount_amount)::DECIMAL(19, 4) AS net_revenue,
        count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(units)::BIGINT AS units
    FROM both_states JOIN billed USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
old AS (SELECT * EXCLUDE (is_new) FROM day WHERE NOT is_new),
new AS (SELECT * EXCLUDE (is_new) FROM day WHERE is_new)
SELECT snapshot_date, tenant_id,
    CASE WHEN old.orders IS NULL THEN 'INSERT' WHEN new.orders IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END AS action,
    new.* EXCLUDE (snapshot_date, tenant_id)
FROM old FULL JOIN new USING (snapshot_date, tenant_id)
WHERE old IS DISTINCT FROM new
