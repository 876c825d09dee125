-- Rows, distinct non-null keys, null keys and surplus rows per table.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS total_rows,
       COUNT(DISTINCT customer_id) AS distinct_keys, COUNT(*) - COUNT(customer_id) AS null_keys,
       COUNT(*) - COUNT(DISTINCT customer_id) AS violations FROM customers
UNION ALL SELECT 'products', 'product_id', COUNT(*), COUNT(DISTINCT product_id), COUNT(*) - COUNT(product_id),
       COUNT(*) - COUNT(DISTINCT product_id) FROM products
UNION ALL SELECT 'customer_orders', 'order_id', COUNT(*), COUNT(DISTINCT order_id), COUNT(*) - COUNT(order_id),
       COUNT(*) - COUNT(DISTINCT order_id) FROM customer_orders
UNION ALL SELECT 'order_items', 'item_id', COUNT(*), COUNT(DISTINCT item_id), COUNT(*) - COUNT(item_id),
       COUNT(*) - COUNT(DISTINCT item_id) FROM order_items
