WITH day AS (
    SELECT product_id, (occurred_at AT TIME ZONE 'UTC')::DATE AS movement_date,
        sum(if(movement_type = 'IN', quantity, 0)) AS received,
        sum(if(movement_type = 'OUT', quantity, 0)) AS issued
    FROM stock_movement
    WHERE movement_type IN ('IN', 'OUT')
    GROUP BY ALL
)
SELECT product_id, movement_date,
    sum(received - issued) OVER (PARTITION BY product_id ORDER BY movement_date)::BIGINT
        AS closing_balance,
    sum(issued) OVER (
        PARTITION BY product_id ORDER BY movement_date RANGE INTERVAL 29 DAYS PRECEDING
    )::BIGINT AS demand_30d,
    30 * closing_balance / nullif(demand_30d, 0) AS days_of_cover,
    CASE WHEN days_of_cover >= 21 THEN 'HEALTHY' WHEN days_of_cover >= 7 THEN 'REORDER'
        WHEN demand_30d <> 0 THEN 'CRITICAL' ELSE 'NO_DEMAND' END AS inventory_health
FROM day
