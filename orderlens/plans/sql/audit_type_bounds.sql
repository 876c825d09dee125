-- Values longer than their declared length, in code points.
SELECT 'customers' AS table_name, 'customer_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(customer_name) > 100) AS violations FROM customers
UNION ALL SELECT 'customers', 'email', 150, COUNT(*) FILTER (WHERE length(email) > 150) FROM customers
UNION ALL SELECT 'customers', 'city', 50, COUNT(*) FILTER (WHERE length(city) > 50) FROM customers
UNION ALL SELECT 'products', 'product_name', 150, COUNT(*) FILTER (WHERE length(product_name) > 150) FROM products
UNION ALL SELECT 'products', 'category', 50, COUNT(*) FILTER (WHERE length(category) > 50) FROM products
UNION ALL SELECT 'customer_orders', 'status', 20, COUNT(*) FILTER (WHERE length(status) > 20) FROM customer_orders
UNION ALL SELECT 'customer_intake', 'customer_name', 100, COUNT(*) FILTER (WHERE length(customer_name) > 100) FROM customer_intake
UNION ALL SELECT 'customer_intake', 'email', 150, COUNT(*) FILTER (WHERE length(email) > 150) FROM customer_intake
UNION ALL SELECT 'customer_intake', 'city', 50, COUNT(*) FILTER (WHERE length(city) > 50) FROM customer_intake
