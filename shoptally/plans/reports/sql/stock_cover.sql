WITH stocked AS (
    SELECT *, (
        SELECT coalesce(sum(quantity), 0)
        FROM stock_movement
        WHERE stock_movement.product_id = product.product_id AND movement_type = 'OUT'
            AND occurred_at >= TIMESTAMPTZ '2026-08-01 00:00:00+00'
    ) AS demand
    FROM product
)
SELECT product_id, sku, name, stock_quantity, demand / 30 AS avg_daily_demand,
    30 * stock_quantity::BIGINT / nullif(demand, 0) AS days_of_cover,
    CASE WHEN days_of_cover >= 21 THEN 'HEALTHY' WHEN days_of_cover >= 7 THEN 'REORDER'
        WHEN demand <> 0 THEN 'CRITICAL' ELSE 'NO_DEMAND' END AS inventory_health
FROM stocked
