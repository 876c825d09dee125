-- Waits between a customer's buying days; each row looks at all waits of at least its length.
WITH lines AS (
  SELECT o.customer_id, o.order_date, i.quantity * p.unit_price AS line_total
  FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM customer_orders) o USING (order_id)
  JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
  WHERE o.status <> 'cancelled' AND i.quantity <= 100),
days AS (SELECT DISTINCT customer_id, order_date FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
waits AS (
  SELECT lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS following,
         coalesce(following, (SELECT max(order_date) FROM days)) - order_date AS days FROM days),
rows AS (
  SELECT w.days, count(*) FILTER (w.following IS NOT NULL) AS ordered,
         (SELECT count(*) FROM waits o WHERE o.days >= w.days) AS waiting
  FROM waits w GROUP BY w.days HAVING ordered > 0)
SELECT days::INT AS days, waiting, ordered,
       (SELECT product(1 - r.ordered / r.waiting) FROM rows r WHERE r.days <= rows.days) AS not_yet FROM rows
