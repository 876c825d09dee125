-- Nulls per declared not-null column, rows as stored.
SELECT 'customers' AS table_name, 'customer_name' AS column_name, COUNT(*) - COUNT(customer_name) AS violations FROM customers
UNION ALL SELECT 'customers', 'email', COUNT(*) - COUNT(email) FROM customers
UNION ALL SELECT 'customers', 'registration_date', COUNT(*) - COUNT(registration_date) FROM customers
UNION ALL SELECT 'products', 'product_name', COUNT(*) - COUNT(product_name) FROM products
UNION ALL SELECT 'products', 'category', COUNT(*) - COUNT(category) FROM products
UNION ALL SELECT 'products', 'unit_price', COUNT(*) - COUNT(unit_price) FROM products
UNION ALL SELECT 'customer_orders', 'customer_id', COUNT(*) - COUNT(customer_id) FROM customer_orders
UNION ALL SELECT 'customer_orders', 'order_date', COUNT(*) - COUNT(order_date) FROM customer_orders
UNION ALL SELECT 'customer_orders', 'status', COUNT(*) - COUNT(status) FROM customer_orders
UNION ALL SELECT 'order_items', 'order_id', COUNT(*) - COUNT(order_id) FROM order_items
UNION ALL SELECT 'order_items', 'product_id', COUNT(*) - COUNT(product_id) FROM order_items
UNION ALL SELECT 'order_items', 'quantity', COUNT(*) - COUNT(quantity) FROM order_items
