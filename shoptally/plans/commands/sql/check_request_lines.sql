WITH element AS (
    SELECT command_id, tenant_id AS caller_id, generate_subscripts(order_lines, 1) AS place,
        unnest(order_lines) AS wanted
    FROM (SELECT DISTINCT * FROM order_command WHERE operation = 'CREATE_ORDER')
),
judged AS (
    SELECT command_id, place::INT AS line_number, wanted.product_id, wanted.quantity, unit_price,
        CASE WHEN wanted.product_id IS NULL OR coalesce(wanted.quantity, 0) <= 0 THEN 'MALFORMED'
            WHEN count(*) OVER (PARTITION BY command_id, wanted.product_id) > 1 THEN 'REPEATED'
            WHEN tenant_id IS NULL THEN 'UNKNOWN'
            WHEN tenant_id IS DISTINCT FROM caller_id THEN 'OTHER_TENANT'
            WHEN wanted.quantity > stock_quantity THEN 'SHORT'
            ELSE 'OK' END AS verdict
    FROM element LEFT JOIN product ON product.product_id = wanted.product_id
)
SELECT command_id, line_number, product_id, quantity, verdict,
    if(verdict IN ('OK', 'SHORT'), unit_price, NULL) AS unit_price,
    if(verdict IN ('OK', 'SHORT'), quantity * unit_price, NULL)::DECIMAL(19, 4) AS line_total
FROM judged
