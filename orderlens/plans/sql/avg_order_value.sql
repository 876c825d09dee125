-- Per customer, orders, revenue and revenue per order rounded half-up to cents.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
lines AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, o.status,
         p.category, p.unit_price, i.quantity * p.unit_price AS line_total
  FROM i JOIN o ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
    AND i.quantity IS NOT NULL AND i.quantity <= 100)
, t AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS n, SUM(line_total) AS revenue,
         CAST(SUM(line_total) * 100 AS HUGEINT) AS c
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, n AS total_orders, CAST(revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
         AS avg_order_value
FROM t
