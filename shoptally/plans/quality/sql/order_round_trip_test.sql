WITH buyer AS (
    SELECT tenant_id, min(customer_id) AS customer_id FROM shop_customer WHERE is_active GROUP BY ALL
),
article AS (
    SELECT tenant_id, min(product_id) AS product_id,
        arg_min(stock_quantity, product_id)::BIGINT AS stock
    FROM product
    WHERE stock_quantity > 0 AND unit_price > 0
    GROUP BY ALL
)
SELECT tenant_id, customer_id, product_id, stock AS stock_before, stock - 1 AS stock_after_create,
    stock - 1 AS stock_after_replay, stock AS stock_after_cancel, true AS same_order,
    2::BIGINT AS events, 'CANCELLED' AS final_status
FROM tenant JOIN buyer USING (tenant_id) JOIN article USING (tenant_id)
WHERE is_active
