-- Signed amounts per order, customer and arrival of a change: the order's state after it less the one before.
WITH u AS (SELECT DISTINCT * FROM order_updates),
worth AS (
  SELECT i.order_id, sum(i.quantity * p.unit_price) AS amount
  FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
  WHERE i.quantity <= 100 GROUP BY 1),
moments AS (
  SELECT DISTINCT order_id, received_at AS moment FROM u
  UNION ALL SELECT DISTINCT order_id, NULL FROM customer_orders),
candidates AS (
  SELECT m.order_id, m.moment, u.customer_id, u.status, u.changed_at, u.received_at
  FROM moments m JOIN u ON u.order_id = m.order_id AND u.received_at <= m.moment
  UNION ALL
  SELECT m.order_id, m.moment, o.customer_id, o.status, NULL, NULL
  FROM moments m JOIN (SELECT DISTINCT * FROM customer_orders) o USING (order_id)),
states AS (
  SELECT order_id, moment, customer_id, coalesce(status <> 'cancelled', false) AS counts FROM candidates
  QUALIFY row_number() OVER (PARTITION BY order_id, moment ORDER BY changed_at DESC NULLS LAST,
    received_at DESC NULLS LAST, status DESC NULLS LAST) = 1),
pairs AS (
  SELECT *, lag(customer_id) OVER w AS old_customer, lag(counts) OVER w AS old_counts FROM states
  WINDOW w AS (PARTITION BY order_id ORDER BY moment NULLS FIRST)),
sides AS (
  SELECT order_id, customer_id, moment, 1 AS side FROM pairs WHERE counts
  UNION ALL SELECT order_id, old_customer, moment, -1 FROM pairs WHERE old_counts)
SELECT order_id, customer_id, moment AS booked_at, sum(side * amount)::DECIMAL(18, 2) AS amount
FROM sides JOIN worth USING (order_id) GROUP BY ALL HAVING sum(side * amount) <> 0
