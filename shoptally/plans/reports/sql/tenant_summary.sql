WITH sale AS (
    SELECT order_id, tenant_id, customer_id, order_date AT TIME ZONE 'UTC' AS sold_at,
        sum(quantity) AS units, sum(quantity * unit_price) - any_value(discount_amount) AS net
    FROM sales_order JOIN order_item USING (order_id)
    WHERE status IN ('PAID', 'SHIPPED')
    GROUP BY ALL
),
summary AS (
    SELECT tenant_id, plan_code, is_active,
        (SELECT count(*) FROM shop_customer WHERE tenant_id = tenant.tenant_id AND is_active)
            AS active_customers,
        (SELECT count(*) FROM product WHERE tenant_id = tenant.tenant_id) AS products,
        (SELECT count(*) FROM sales_order WHERE tenant_id = tenant.tenant_id) AS orders,
        (SELECT count(*) FROM sale WHERE tenant_id = tenant.tenant_id) AS finalised_orders,
        (SELECT coalesce(sum(net), 0) FROM sale WHERE tenant_id = tenant.tenant_id)::DECIMAL(19, 4)
            AS net_revenue
    FROM tenant
)
SELECT *, net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM summary
