WITH checked AS (
    SELECT 'payment' AS table_name, payment_id AS id, amount AS value,
        CASE WHEN length(external_reference) > 100 THEN 'TOO_LONG'
            WHEN amount <= 0 OR method NOT IN ('PIX', 'CARD', 'BOLETO', 'TRANSFER') THEN 'BAD_VALUE'
            WHEN order_id NOT IN (SELECT order_id FROM sales_order) THEN 'NO_PARENT'
            ELSE 'LOADED' END AS verdict
    FROM payment
    UNION ALL
    SELECT 'stock_movement', movement_id, quantity,
        CASE WHEN length(reason) > 200 THEN 'TOO_LONG'
            WHEN quantity <= 0 OR movement_type NOT IN ('IN', 'OUT') THEN 'BAD_VALUE'
            WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order)
                OR product_id NOT IN (SELECT product_id FROM product) THEN 'NO_PARENT'
            ELSE 'LOADED' END
    FROM stock_movement
)
SELECT table_name, verdict, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    sum(value)::DECIMAL(19, 4) AS control_total
FROM checked
GROUP BY ALL
