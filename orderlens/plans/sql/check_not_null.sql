-- Summary rows with a null customer_id or customer_name.
WITH summary AS (
WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
lines AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, o.status,
         p.category, p.unit_price, i.quantity * p.unit_price AS line_total
  FROM i JOIN o ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
    AND i.quantity IS NOT NULL AND i.quantity <= 100)
, totals AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, SUM(line_total) AS revenue
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
cat AS (
  SELECT customer_id, category, SUM(line_total) AS revenue
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, category),
ranked AS (
  SELECT customer_id, category,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST) AS rn
  FROM cat),
cents AS (
  SELECT customer_id, total_orders, revenue, CAST(revenue * 100 AS HUGEINT) AS c FROM totals)
SELECT cu.customer_id, cu.customer_name, cu.city, t.total_orders,
       CAST(t.revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(sign(t.c) * ((2 * abs(t.c) + t.total_orders) // (2 * t.total_orders))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
       r.category AS top_category
FROM cents t
JOIN (SELECT DISTINCT customer_id, customer_name, city FROM customers) cu
  ON cu.customer_id = t.customer_id
JOIN ranked r ON r.customer_id = t.customer_id AND r.rn = 1
)
SELECT 'customer_id_not_null' AS check_name, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS violations, COUNT(*) - COUNT(customer_id) = 0 AS passed FROM summary
UNION ALL SELECT 'customer_name_not_null' AS check_name, CAST(COUNT(*) - COUNT(customer_name) AS BIGINT) AS violations, COUNT(*) - COUNT(customer_name) = 0 AS passed FROM summary
