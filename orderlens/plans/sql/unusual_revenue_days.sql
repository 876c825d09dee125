-- Daily revenue against the median of the same weekday in the 13 weeks before.
WITH lines AS (
  SELECT o.customer_id, o.order_date, i.quantity * p.unit_price AS line_total
  FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM customer_orders) o USING (order_id)
  JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
  WHERE o.status <> 'cancelled' AND i.quantity <= 100),
daily AS (
  SELECT day::DATE AS day, coalesce(sum(line_total), 0)::DECIMAL(18, 2) AS revenue
  FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day FROM lines)
  LEFT JOIN lines ON order_date = day GROUP BY 1),
earlier AS (
  SELECT a.day, a.revenue, list_sort(list(b.revenue)) AS past
  FROM daily a LEFT JOIN daily b ON b.day < a.day AND a.day - b.day <= 91 AND (a.day - b.day) % 7 = 0 GROUP BY ALL),
medians AS (SELECT *, CASE WHEN len(past) = 13 AND past[1] IS NOT NULL THEN past[7] END AS expected FROM earlier),
spreads AS (SELECT *, CASE WHEN expected IS NOT NULL THEN list_sort([abs(x - expected) FOR x IN past])[7] END AS spread FROM medians)
SELECT day, revenue, expected, spread, abs(revenue - expected) > 8 * spread AS unusual FROM spreads
