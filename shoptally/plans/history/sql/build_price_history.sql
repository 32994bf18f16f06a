WITH point AS (
    SELECT product_id, changed_at AS valid_from, arg_max(price, change_id) AS price
    FROM price_change SEMI JOIN product USING (product_id)
    WHERE price > 0
    GROUP BY ALL
),
opening AS (
    SELECT * FROM point
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, price,
    valid_to IS NULL AS is_current
FROM opening
