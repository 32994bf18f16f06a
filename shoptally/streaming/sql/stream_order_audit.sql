WITH version AS (
    SELECT DISTINCT * FROM order_change
    UNION ALL BY NAME
    SELECT *, false AS is_deleted FROM sales_order
),
imaged AS (
    SELECT order_id, change_id, changed_at, coalesce(actor, login_name) AS changed_by,
        if(is_deleted, NULL,
            struct_pack(tenant_id, customer_id, status, discount_amount, order_date)) AS new
    FROM version
),
write AS (
    SELECT *, lag(new) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id) AS old
    FROM imaged
    QUALIFY change_id IS NOT NULL AND coalesce(old, new) IS NOT NULL
)
SELECT change_id, order_id, coalesce(new.tenant_id, old.tenant_id) AS tenant_id,
    CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS action_type,
    changed_by, old.status AS before_status, new.status AS after_status,
    old.discount_amount AS before_discount, new.discount_amount AS after_discount
FROM write
