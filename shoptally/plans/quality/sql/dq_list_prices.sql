WITH latest AS (
    SELECT product_id, last(price ORDER BY changed_at, change_id) AS list_price,
        max(changed_at) AS listed_at
    FROM price_change
    WHERE price > 0 AND changed_at <= TIMESTAMPTZ '2026-08-31 00:00:00+00'
    GROUP BY ALL
)
SELECT product_id, tenant_id, unit_price, list_price, listed_at
FROM product LEFT JOIN latest USING (product_id)
WHERE unit_price IS DISTINCT FROM list_price
