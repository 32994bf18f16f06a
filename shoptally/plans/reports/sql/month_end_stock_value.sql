WITH month AS (
    SELECT first_day::DATE AS month_start,
        (first_day + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS closed_at
    FROM generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2026-08-01', INTERVAL 1 MONTH)
        AS series(first_day)
),
closing_stock AS (
    SELECT product_id, month_start,
        sum(quantity::BIGINT * CASE movement_type WHEN 'IN' THEN 1 WHEN 'OUT' THEN -1 END) AS balance
    FROM stock_movement JOIN month ON occurred_at < closed_at
    GROUP BY ALL
),
closing_price AS (
    SELECT product_id, month_start, last(price ORDER BY changed_at, change_id) AS price
    FROM price_change JOIN month ON changed_at < closed_at
    WHERE price > 0
    GROUP BY ALL
)
SELECT tenant_id, month_start, count(*) AS products, sum(balance)::BIGINT AS units,
    coalesce(sum(balance::BIGINT * price), 0)::DECIMAL(19, 4) AS stock_value,
    count(*) - count(price) AS unpriced_products
FROM product
    JOIN closing_stock USING (product_id)
    LEFT JOIN closing_price USING (product_id, month_start)
WHERE balance > 0
GROUP BY ALL
