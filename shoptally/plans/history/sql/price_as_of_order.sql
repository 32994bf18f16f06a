WITH point AS (
    SELECT product_id, changed_at, arg_max(price, change_id) AS price
    FROM price_change
    WHERE price > 0
    GROUP BY ALL
),
line AS (SELECT order_item.*, order_date FROM order_item JOIN sales_order USING (order_id))
SELECT order_item_id, line.product_id, unit_price AS charged_price, price AS list_price,
    (quantity * (unit_price - price))::DECIMAL(19, 4) AS price_gap
FROM line ASOF LEFT JOIN point ON line.product_id = point.product_id AND order_date >= changed_at
