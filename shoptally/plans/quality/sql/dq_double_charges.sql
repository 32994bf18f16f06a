SELECT payment_id, order_id, amount, external_reference,
    min(payment_id) OVER (PARTITION BY order_id, amount, method, external_reference)
        AS first_payment_id
FROM payment
WHERE external_reference <> ''
QUALIFY payment_id > first_payment_id
