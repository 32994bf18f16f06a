WITH RECURSIVE identifier AS (
    SELECT customer_id, tenant_id, kind,
        translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM shop_customer UNPIVOT (text FOR kind IN (email, document_number))
    WHERE key <> ''
),
spoke AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY tenant_id, kind, key) AS b
    FROM identifier
    QUALIFY a <> b
),
link AS (SELECT a, b FROM spoke UNION SELECT b, a FROM spoke),
reach(customer_id, origin) AS (
    SELECT b, b FROM spoke WHERE b NOT IN (SELECT a FROM spoke)
    UNION
    SELECT b, origin FROM reach JOIN link ON a = customer_id
)
SELECT customer_id, tenant_id, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach JOIN shop_customer USING (customer_id)
GROUP BY customer_id, tenant_id
