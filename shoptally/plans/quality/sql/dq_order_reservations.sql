WITH ordered AS (SELECT order_id, product_id, sum(quantity) AS wanted FROM order_item GROUP BY ALL),
moved AS (
    SELECT order_id, product_id,
        sum(quantity::BIGINT * CASE movement_type WHEN 'OUT' THEN 1 WHEN 'IN' THEN -1 END) AS held
    FROM stock_movement
    GROUP BY ALL
)
SELECT order_id, product_id, status,
    if(status = 'CANCELLED', 0, coalesce(wanted, 0))::BIGINT AS expected_units,
    coalesce(held, 0)::BIGINT AS held_units
FROM ordered FULL JOIN moved USING (order_id, product_id) JOIN sales_order USING (order_id)
WHERE expected_units <> held_units
