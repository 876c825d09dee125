-- One violation count per declared rule of the four source tables, rows as stored.
WITH r AS (
  SELECT 'customers' AS table_name, 'not_null:customer_name' AS check_name, COUNT(*) - COUNT(customer_name) AS violations FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'not_null:email' AS check_name, COUNT(*) - COUNT(email) AS violations FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'not_null:registration_date' AS check_name, COUNT(*) - COUNT(registration_date) AS violations FROM customers
  UNION ALL SELECT 'products' AS table_name, 'not_null:product_name' AS check_name, COUNT(*) - COUNT(product_name) AS violations FROM products
  UNION ALL SELECT 'products' AS table_name, 'not_null:category' AS check_name, COUNT(*) - COUNT(category) AS violations FROM products
  UNION ALL SELECT 'products' AS table_name, 'not_null:unit_price' AS check_name, COUNT(*) - COUNT(unit_price) AS violations FROM products
  UNION ALL SELECT 'customer_orders' AS table_name, 'not_null:customer_id' AS check_name, COUNT(*) - COUNT(customer_id) AS violations FROM customer_orders
  UNION ALL SELECT 'customer_orders' AS table_name, 'not_null:order_date' AS check_name, COUNT(*) - COUNT(order_date) AS violations FROM customer_orders
  UNION ALL SELECT 'customer_orders' AS table_name, 'not_null:status' AS check_name, COUNT(*) - COUNT(status) AS violations FROM customer_orders
  UNION ALL SELECT 'order_items' AS table_name, 'not_null:order_id' AS check_name, COUNT(*) - COUNT(order_id) AS violations FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'not_null:product_id' AS check_name, COUNT(*) - COUNT(product_id) AS violations FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'not_null:quantity' AS check_name, COUNT(*) - COUNT(quantity) AS violations FROM order_items
  UNION ALL SELECT 'customers', 'primary_key:customer_id', COUNT(*) - COUNT(DISTINCT customer_id) FROM customers
  UNION ALL SELECT 'products', 'primary_key:product_id', COUNT(*) - COUNT(DISTINCT product_id) FROM products
  UNION ALL SELECT 'customer_orders', 'primary_key:order_id', COUNT(*) - COUNT(DISTINCT order_id) FROM customer_orders
  UNION ALL SELECT 'order_items', 'primary_key:item_id', COUNT(*) - COUNT(DISTINCT item_id) FROM order_items
  UNION ALL SELECT 'customers', 'unique:email', COUNT(email) - COUNT(DISTINCT email) FROM customers
  UNION ALL SELECT 'customer_orders', 'foreign_key:customer_id', COUNT(*) FROM customer_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'foreign_key:order_id', COUNT(*) FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'foreign_key:product_id', COUNT(*) FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'products', 'positive:unit_price', COUNT(*) FILTER (WHERE unit_price <= 0) FROM products
  UNION ALL SELECT 'order_items', 'positive:quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM order_items
  UNION ALL SELECT 'customer_orders', 'domain:status', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'shipped', 'processing', 'cancelled')) FROM customer_orders
  UNION ALL SELECT 'customers', 'length:customer_name', COUNT(*) FILTER (WHERE length(customer_name) > 100) FROM customers
  UNION ALL SELECT 'customers', 'length:email', COUNT(*) FILTER (WHERE length(email) > 150) FROM customers
  UNION ALL SELECT 'customers', 'length:city', COUNT(*) FILTER (WHERE length(city) > 50) FROM customers
  UNION ALL SELECT 'products', 'length:product_name', COUNT(*) FILTER (WHERE length(product_name) > 150) FROM products
  UNION ALL SELECT 'products', 'length:category', COUNT(*) FILTER (WHERE length(category) > 50) FROM products
  UNION ALL SELECT 'customer_orders', 'length:status', COUNT(*) FILTER (WHERE length(status) > 20) FROM customer_orders)
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
