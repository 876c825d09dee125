-- Rows, distinct rows and removed repeats per table.
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS removed
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'customer_orders', (SELECT COUNT(*) FROM customer_orders), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_orders)),
       (SELECT COUNT(*) FROM customer_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_orders))
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_updates', (SELECT COUNT(*) FROM order_updates), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_updates)),
       (SELECT COUNT(*) FROM order_updates) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_updates))
