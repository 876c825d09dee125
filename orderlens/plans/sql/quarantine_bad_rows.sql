-- Distinct source rows breaking a declared rule, with the sorted rule names.
WITH c AS (SELECT DISTINCT * FROM customers),
p AS (SELECT DISTINCT * FROM products),
o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT DISTINCT * FROM order_items),
shared AS (SELECT email FROM c WHERE email IS NOT NULL GROUP BY email HAVING COUNT(DISTINCT customer_id) >= 2),
flagged AS (
  SELECT 'customers' AS table_name, customer_id AS row_key, list_sort(list_filter([
      CASE WHEN customer_name IS NULL THEN 'not_null:customer_name' END,
      CASE WHEN email IS NULL THEN 'not_null:email' END,
      CASE WHEN registration_date IS NULL THEN 'not_null:registration_date' END,
      CASE WHEN email IN (SELECT email FROM shared) THEN 'unique:email' END,
      CASE WHEN length(customer_name) > 100 THEN 'length:customer_name' END,
      CASE WHEN length(email) > 150 THEN 'length:email' END,
      CASE WHEN length(city) > 50 THEN 'length:city' END], lambda x: x IS NOT NULL)) AS rules
  FROM c
  UNION ALL
  SELECT 'products', product_id, list_sort(list_filter([
      CASE WHEN product_name IS NULL THEN 'not_null:product_name' END,
      CASE WHEN category IS NULL THEN 'not_null:category' END,
      CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END,
      CASE WHEN unit_price <= 0 THEN 'positive:unit_price' END,
      CASE WHEN length(product_name) > 150 THEN 'length:product_name' END,
      CASE WHEN length(category) > 50 THEN 'length:category' END], lambda x: x IS NOT NULL))
  FROM p
  UNION ALL
  SELECT 'customer_orders', order_id, list_sort(list_filter([
      CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
      CASE WHEN order_date IS NULL THEN 'not_null:order_date' END,
      CASE WHEN status IS NULL THEN 'not_null:status' END,
      CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'foreign_key:customer_id' END,
      CASE WHEN status NOT IN ('completed', 'shipped', 'processing', 'cancelled') THEN 'domain:status' END],
      lambda x: x IS NOT NULL))
  FROM o
  UNION ALL
  SELECT 'order_items', item_id, list_sort(list_filter([
      CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
      CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
      CASE WHEN quantity IS NULL THEN 'not_null:quantity' END,
      CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_orders) THEN 'foreign_key:order_id' END,
      CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) THEN 'foreign_key:product_id' END,
      CASE WHEN quantity <= 0 THEN 'positive:quantity' END], lambda x: x IS NOT NULL))
  FROM i)
SELECT table_name, row_key, rules FROM flagged WHERE len(rules) > 0
