-- Buying customers scored 1 to 5 by the share of customers with a smaller value.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
lines AS (
  SELECT i.order_id, i.product_id, o.customer_id, o.order_date, i.quantity * p.unit_price AS line_total
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id)
  JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
  WHERE o.status <> 'cancelled' AND i.quantity <= 100),
known AS (SELECT DISTINCT customer_id, registration_date FROM customers),
totals AS (
  SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(DISTINCT order_id) AS total_orders,
         CAST(SUM(line_total) AS DECIMAL(18,2)) AS total_revenue
  FROM lines WHERE customer_id IN (SELECT customer_id FROM known) GROUP BY 1)
SELECT *,
  CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY total_orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY total_revenue NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS revenue_score
FROM totals
