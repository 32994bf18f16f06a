WITH counted AS (
    SELECT count(*) AS checked,
        count(COLUMNS(*)) AS "tenant.\0"
    FROM tenant
    UNION ALL BY NAME
    SELECT count(*) AS checked,
        count(COLUMNS(* EXCLUDE (document_number))) AS "shop_customer.\0"
    FROM shop_customer
    UNION ALL BY NAME
    SELECT count(*) AS checked,
        count(COLUMNS(*)) AS "product.\0"
    FROM product
    UNION ALL BY NAME
    SELECT count(*) AS checked,
        count(COLUMNS(* EXCLUDE (notes))) AS "sales_order.\0"
    FROM sales_order
    UNION ALL BY NAME
    SELECT count(*) AS checked,
        count(COLUMNS(*)) AS "order_item.\0"
    FROM order_item
    UNION ALL BY NAME
    SELECT count(*) AS checked,
        count(COLUMNS(* EXCLUDE (external_reference))) AS "payment.\0"
    FROM payment
    UNION ALL BY NAME
    SELECT count(*) AS checked,
        count(COLUMNS(* EXCLUDE (order_id, reason))) AS "stock_movement.\0"
    FROM stock_movement
    UNION ALL BY NAME
    SELECT count(*) AS checked,
        count(COLUMNS(* EXCLUDE (processed_at, last_error))) AS "outbox_event.\0"
    FROM outbox_event
    UNION ALL BY NAME
    SELECT count(*) AS checked,
        count(COLUMNS(* EXCLUDE (resource_id))) AS "idempotency_ledger.\0"
    FROM idempotency_ledger
)
SELECT column_name, checked, checked - filled AS nulls, checked = filled AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (checked)) INTO NAME column_name VALUE filled)
