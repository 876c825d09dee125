-- Closing revenue of every day with a change, worked out anew for every day on which something arrived.
WITH u AS (SELECT DISTINCT order_id, status, changed_at, received_at, changed_at::DATE AS changed, received_at::DATE AS received
           FROM order_updates),
worth AS (
  SELECT i.order_id, sum(i.quantity * p.unit_price) AS amount
  FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
  WHERE i.quantity <= 100 GROUP BY 1),
stored AS (
  SELECT order_id, CASE WHEN status <> 'cancelled' THEN amount ELSE 0 END AS amount
  FROM (SELECT DISTINCT order_id, status FROM customer_orders) JOIN worth USING (order_id)),
grid AS (
  SELECT v.day AS closing_day, k.day AS known_on
  FROM (SELECT DISTINCT changed AS day FROM u) v
  JOIN (SELECT received AS day FROM u UNION SELECT changed FROM u UNION SELECT changed - 1 FROM u) k ON k.day >= v.day - 1),
winners AS (
  SELECT closing_day, known_on, order_id,
         arg_max(status, (changed_at, received_at, coalesce(status, ''))) FILTER (status IS NOT NULL) AS best,
         max((changed_at, received_at)) AS last, max((changed_at, received_at)) FILTER (status IS NOT NULL) AS last_known
  FROM grid JOIN u ON changed <= closing_day AND received <= known_on GROUP BY ALL),
moved AS (
  SELECT closing_day, known_on,
         sum(CASE WHEN last = last_known AND best <> 'cancelled' THEN worth.amount ELSE 0 END - coalesce(stored.amount, 0)) AS amount
  FROM winners JOIN worth USING (order_id) LEFT JOIN stored USING (order_id) GROUP BY ALL),
totals AS (
  SELECT closing_day, known_on, coalesce(moved.amount, 0) + (SELECT coalesce(sum(amount), 0) FROM stored) AS revenue
  FROM grid LEFT JOIN moved USING (closing_day, known_on)),
steps AS (SELECT *, lag(revenue) OVER (PARTITION BY closing_day ORDER BY known_on) AS before FROM totals)
SELECT closing_day, known_on, revenue::DECIMAL(18, 2) AS revenue FROM steps
WHERE known_on = closing_day OR known_on > closing_day AND revenue <> before
