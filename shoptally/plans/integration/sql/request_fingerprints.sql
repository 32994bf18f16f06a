WITH call AS (SELECT DISTINCT * FROM order_command WHERE operation = 'CREATE_ORDER'),
spelled AS (
    SELECT command_id,
        string_agg(concat(wanted.product_id, ':', wanted.quantity), ','
            ORDER BY wanted.product_id NULLS FIRST, wanted.quantity NULLS FIRST) AS lines
    FROM (SELECT command_id, unnest(order_lines) AS wanted FROM call)
    GROUP BY ALL
)
SELECT command_id,
    concat(tenant_id, '|', customer_id, '|', coalesce(discount_amount, 0), '|', lines)
        AS canonical_text,
    sha256(canonical_text) AS fingerprint,
    count(*) OVER (PARTITION BY canonical_text) AS same_content
FROM call LEFT JOIN spelled USING (command_id)
