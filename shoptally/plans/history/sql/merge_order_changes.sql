WITH last_change AS (
    SELECT * FROM order_change
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM sales_order ANTI JOIN last_change USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM last_change WHERE NOT is_deleted
)
SELECT order_id, tenant_id, customer_id, order_date, status, discount_amount, notes,
    change_id AS last_change_id
FROM merged
