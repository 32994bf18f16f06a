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
SELECT change_id, coalesce(new.tenant_id, old.tenant_id) AS tenant_id,
    'sales.sales_order' AS entity_name, order_id::VARCHAR AS entity_id,
    CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS action_type,
    changed_at, changed_by,
    '{"order_id":' || order_id || ',"customer_id":' || old.customer_id
        || ',"status":' || to_json(old.status) || ',"discount_amount":' || old.discount_amount
        || strftime(old.order_date AT TIME ZONE 'UTC', ',"order_date":"%Y-%m-%dT%H:%M:%S"}')
        AS before_json,
    '{"order_id":' || order_id || ',"customer_id":' || new.customer_id
        || ',"status":' || to_json(new.status) || ',"discount_amount":' || new.discount_amount
        || strftime(new.order_date AT TIME ZONE 'UTC', ',"order_date":"%Y-%m-%dT%H:%M:%S"}')
        AS after_json
FROM write
