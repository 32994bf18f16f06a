SELECT DISTINCT command_id, session_tenant_id, tenant_id,
    CASE WHEN session_tenant_id IS NULL THEN 'NO_SESSION'
        WHEN session_tenant_id NOT IN (SELECT tenant_id FROM tenant WHERE is_active) THEN '54001'
        WHEN tenant_id IS DISTINCT FROM session_tenant_id THEN 'BLOCKED'
        ELSE 'ALLOWED' END AS verdict
FROM order_command
WHERE operation = 'CREATE_ORDER'
