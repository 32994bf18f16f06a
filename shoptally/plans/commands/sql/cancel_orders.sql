WITH call AS (
    SELECT command_id, order_id, status,
        row_number() OVER (PARTITION BY order_id, tenant_id ORDER BY requested_at, command_id) = 1
            AND status NOT IN ('SHIPPED', 'CANCELLED') AS accepted
    FROM (SELECT DISTINCT * FROM order_command WHERE operation = 'CANCEL_ORDER')
        LEFT JOIN sales_order USING (order_id, tenant_id)
),
ordered AS (SELECT order_id, sum(quantity)::BIGINT AS units FROM order_item GROUP BY ALL)
SELECT command_id, order_id,
    CASE WHEN accepted THEN 'CANCELLED' WHEN status IS NULL THEN '52010' ELSE '52011' END AS outcome,
    if(accepted, status, NULL) AS from_status,
    if(accepted, coalesce(units, 0), NULL) AS units_returned
FROM call LEFT JOIN ordered USING (order_id)
