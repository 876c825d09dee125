-- Per order month and category of surviving lines: revenue, distinct orders and distinct buyers.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
lines AS (
  SELECT i.order_id, o.customer_id, o.order_date, p.category, i.quantity * p.unit_price AS line_total
  FROM i JOIN o ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
    AND i.quantity IS NOT NULL AND i.quantity <= 100)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       CAST(SUM(line_total) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS buyers
FROM lines GROUP BY 1, 2
