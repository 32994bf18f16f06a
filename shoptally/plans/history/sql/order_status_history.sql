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
SELECT change_id, order_id, old.status AS from_status, new.status AS to_status, changed_at,
    changed_by,
    lag(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
        AS previous_changed_at
FROM write
WHERE new IS NOT NULL AND new.status IS DISTINCT FROM old.status
