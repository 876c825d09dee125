-- Dangling child rows and values per declared reference.
SELECT 'customer_orders' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       COUNT(*) AS orphan_rows, COUNT(DISTINCT customer_id) AS orphan_values
FROM customer_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'order_id', 'customer_orders', COUNT(*), COUNT(DISTINCT order_id)
FROM order_items WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'product_id', 'products', COUNT(*), COUNT(DISTINCT product_id)
FROM order_items WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
