WITH RECURSIVE
billed AS (SELECT order_id, sum(quantity * unit_price) AS gross FROM order_item GROUP BY ALL),
received AS (SELECT order_id, sum(amount) AS cash, count(*) AS bookings FROM payment GROUP BY ALL),
account AS (
    SELECT sales_order.*, gross - discount_amount AS due, coalesce(cash, 0) AS paid,
        coalesce(bookings, 0) AS payments
    FROM sales_order LEFT JOIN billed USING (order_id) LEFT JOIN received USING (order_id)
),
call AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY requested_at, command_id) AS turn
    FROM (SELECT DISTINCT * FROM order_command WHERE operation = 'REGISTER_PAYMENT')
),
walk AS (
    SELECT order_id, 0::BIGINT AS turn, due, false AS accepted, paid
    FROM account
    WHERE due IS NOT NULL AND status <> 'CANCELLED'
    UNION ALL
    SELECT call.order_id, call.turn, due,
        (amount > 0 AND walk.paid + amount <= due
            AND method IN ('PIX', 'CARD', 'BOLETO', 'TRANSFER')) IS TRUE AS fits,
        walk.paid + if(fits, amount, 0)
    FROM walk JOIN call ON call.order_id = walk.order_id AND call.turn = walk.turn + 1
)
SELECT command_id, order_id,
    CASE WHEN due IS NULL THEN '50010'
        WHEN accepted THEN if(paid = due, 'SETTLED', 'PARTIAL')
        WHEN amount <= 0 OR paid + amount > due THEN '50011'
        ELSE 'INVALID' END AS outcome,
    paid::DECIMAL(19, 4) AS paid_after
FROM call LEFT JOIN walk USING (order_id, turn)
