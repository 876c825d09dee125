-- Known customers without a surviving order in the 90 days before the latest order date.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
lines AS (
  SELECT i.order_id, i.product_id, o.customer_id, o.order_date, i.quantity * p.unit_price AS line_total
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id)
  JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
  WHERE o.status <> 'cancelled' AND i.quantity <= 100),
known AS (SELECT DISTINCT customer_id, registration_date FROM customers),
totals AS (SELECT customer_id, MAX(order_date) AS last_order_date, SUM(line_total) AS revenue FROM lines GROUP BY 1)
SELECT customer_id, last_order_date, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS lifetime_revenue
FROM known LEFT JOIN totals USING (customer_id)
WHERE coalesce(last_order_date <= (SELECT MAX(order_date) - 90 FROM o), true)
