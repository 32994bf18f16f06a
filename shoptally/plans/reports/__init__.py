"""Read-only reports on sales, customers, products, stock, cash and tenants."""
