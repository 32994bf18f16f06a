SELECT product_id, stock_quantity,
    coalesce(sum(quantity) FILTER (movement_type = 'IN'), 0)::BIGINT AS units_in,
    coalesce(sum(quantity) FILTER (movement_type = 'OUT'), 0)::BIGINT AS units_out,
    count(*) FILTER (movement_type NOT IN ('IN', 'OUT')) AS other_movements,
    coalesce(stock_quantity, 0) - units_in + units_out AS difference
FROM product FULL JOIN stock_movement USING (product_id)
GROUP BY product_id, stock_quantity
HAVING difference <> 0 OR stock_quantity IS NULL
