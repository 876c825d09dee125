-- Pairs of products in one order: how many orders, and how much more often than by chance.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
lines AS (
  SELECT i.order_id, i.product_id, o.customer_id, o.order_date, i.quantity * p.unit_price AS line_total
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id)
  JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
  WHERE o.status <> 'cancelled' AND i.quantity <= 100),
known AS (SELECT DISTINCT customer_id, registration_date FROM customers),
bought AS (SELECT DISTINCT order_id, product_id FROM lines),
sold AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
          FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders,
       CAST(orders AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM bought) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN sold x ON x.product_id = product_a JOIN sold y ON y.product_id = product_b
