SELECT movement_id, product_id, occurred_at,
    quantity::BIGINT * CASE movement_type WHEN 'IN' THEN 1 WHEN 'OUT' THEN -1 ELSE 0 END
        AS signed_quantity,
    sum(signed_quantity) OVER (PARTITION BY product_id ORDER BY occurred_at, movement_id)::BIGINT
        AS balance_after
FROM stock_movement
