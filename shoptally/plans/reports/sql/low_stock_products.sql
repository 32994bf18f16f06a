SELECT product_id, tenant_id, sku, name, stock_quantity, reorder_level
FROM product
WHERE stock_quantity <= reorder_level
