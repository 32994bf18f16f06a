WITH last_change AS (
    SELECT * FROM order_change
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM sales_order ANTI JOIN last_change USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM last_change WHERE NOT is_deleted
)
SELECT order_id,
    CASE WHEN old.status IS NULL THEN 'INSERT' WHEN new.status IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END AS action_type,
    coalesce(new.tenant_id, old.tenant_id) AS tenant_id,
    CASE WHEN action_type = 'UPDATE' THEN concat_ws(',',
        CASE WHEN old.tenant_id <> new.tenant_id THEN 'tenant_id' END,
        CASE WHEN old.customer_id <> new.customer_id THEN 'customer_id' END,
        CASE WHEN old.order_date <> new.order_date THEN 'order_date' END,
        CASE WHEN old.status <> new.status THEN 'status' END,
        CASE WHEN old.discount_amount <> new.discount_amount THEN 'discount_amount' END,
        CASE WHEN old.notes IS DISTINCT FROM new.notes THEN 'notes' END
    ) END AS changed_columns,
    old.status AS old_status, new.status AS new_status
FROM sales_order AS old FULL JOIN merged AS new USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
