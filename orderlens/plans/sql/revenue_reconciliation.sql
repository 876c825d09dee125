-- Surviving revenue split into what reaches the summary and what has no known customer.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
lines AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, o.status,
         p.category, p.unit_price, i.quantity * p.unit_price AS line_total
  FROM i JOIN o ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
    AND i.quantity IS NOT NULL AND i.quantity <= 100)
SELECT (SELECT COUNT(*) FROM i) AS distinct_lines,
       (SELECT COUNT(*) FROM lines) AS surviving_lines,
       CAST(coalesce((SELECT SUM(line_total) FROM lines), 0) AS DECIMAL(18,2)) AS surviving_revenue,
       CAST(coalesce((SELECT SUM(line_total) FROM lines
                      WHERE customer_id IN (SELECT customer_id FROM customers)), 0) AS DECIMAL(18,2)) AS summary_revenue,
       CAST(coalesce((SELECT SUM(line_total) FROM lines
                      WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)), 0)
            AS DECIMAL(18,2)) AS unattributed_revenue
