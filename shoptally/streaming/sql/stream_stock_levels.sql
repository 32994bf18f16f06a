SELECT product_id, tenant_id,
    sum(if(movement_type = 'IN', 1, -1) * quantity::BIGINT)::BIGINT AS balance,
    count(*) AS movements, max(occurred_at) AS last_movement_at,
    balance <= reorder_level AS needs_reorder
FROM stock_movement JOIN product USING (product_id)
WHERE movement_type IN ('IN', 'OUT')
GROUP BY product_id, tenant_id, reorder_level
