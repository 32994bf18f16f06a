WITH checked_tenant AS (
    SELECT 'tenant' AS table_name, tenant_id AS row_id, tenant_key AS unique_key,
        CASE WHEN length(legal_name) > 160 THEN 'TOO_LONG'
            WHEN plan_code NOT IN ('STARTER', 'PRO', 'ENTERPRISE') THEN 'BAD_VALUE' END AS fault
    FROM tenant
),
loaded_tenant AS (SELECT min(row_id) FROM checked_tenant WHERE fault IS NULL GROUP BY unique_key),
checked AS (
    FROM checked_tenant
    UNION ALL
    SELECT 'shop_customer', customer_id, email,
        CASE WHEN email IS NULL THEN 'MISSING'
            WHEN length(full_name) > 150 OR length(email) > 254 OR length(document_number) > 20
                THEN 'TOO_LONG'
            WHEN tenant_id NOT IN (FROM loaded_tenant) THEN 'NO_PARENT' END
    FROM shop_customer
    UNION ALL
    SELECT 'product', product_id, sku,
        CASE WHEN length(sku) > 40 OR length(name) > 160 THEN 'TOO_LONG'
            WHEN unit_price <= 0 OR stock_quantity < 0 OR reorder_level < 0 THEN 'BAD_VALUE'
            WHEN tenant_id NOT IN (FROM loaded_tenant) THEN 'NO_PARENT' END
    FROM product
)
SELECT table_name, row_id, coalesce(fault, 'DUPLICATE') AS reason
FROM checked
QUALIFY fault IS NOT NULL OR row_id > min(row_id) OVER (PARTITION BY table_name, fault, unique_key)
