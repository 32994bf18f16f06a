WITH day AS (
    SELECT product_id, (occurred_at AT TIME ZONE 'UTC')::DATE AS movement_date,
        sum(sum(if(movement_type = 'IN', 1, -1) * quantity::BIGINT))
            OVER (PARTITION BY product_id ORDER BY movement_date) AS balance
    FROM stock_movement
    WHERE movement_type IN ('IN', 'OUT')
    GROUP BY product_id, movement_date
),
empty_day AS (
    SELECT *, min(movement_date) FILTER (balance > 0)
        OVER (PARTITION BY product_id ORDER BY movement_date DESC) AS restocked_on
    FROM day
    QUALIFY balance <= 0
)
SELECT product_id, min(movement_date) AS out_since, restocked_on,
    min(balance)::BIGINT AS lowest_balance, (restocked_on - out_since)::INT AS days_out
FROM empty_day
GROUP BY product_id, restocked_on
