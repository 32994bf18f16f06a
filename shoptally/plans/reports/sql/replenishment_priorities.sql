WITH earned AS (
    SELECT product_id, sum(quantity * unit_price) AS revenue
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
placed AS (
    SELECT product_id, nullif(sum(revenue) OVER (PARTITION BY tenant_id), 0) AS total,
        sum(revenue) OVER (PARTITION BY tenant_id ORDER BY revenue DESC, product_id) AS reached
    FROM earned JOIN product USING (product_id)
),
wanted AS (
    SELECT product_id, sum(quantity)::BIGINT AS demand
    FROM stock_movement
    WHERE movement_type = 'OUT' AND occurred_at >= TIMESTAMPTZ '2026-08-01 00:00:00+00'
    GROUP BY ALL
)
SELECT product_id, tenant_id, stock_quantity, demand,
    if(30 * stock_quantity::BIGINT < 7 * demand, 'CRITICAL', 'REORDER') AS inventory_health,
    CASE WHEN sign(total) * (100 * reached - 80 * total) <= 0 THEN 'A'
        WHEN sign(total) * (100 * reached - 95 * total) <= 0 THEN 'B' ELSE 'C' END AS abc_class,
    ceil(21 * demand / 30)::BIGINT - stock_quantity AS units_needed
FROM product JOIN wanted USING (product_id) LEFT JOIN placed USING (product_id)
WHERE demand > 0 AND 30 * stock_quantity::BIGINT < 21 * demand
