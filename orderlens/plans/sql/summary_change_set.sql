-- Customers whose summary row changes when the change feed is applied.
WITH b AS (
WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
lines AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, o.status,
         p.category, p.unit_price, i.quantity * p.unit_price AS line_total
  FROM i JOIN o ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
    AND i.quantity IS NOT NULL AND i.quantity <= 100)
, totals AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, SUM(line_total) AS revenue
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
cat AS (
  SELECT customer_id, category, SUM(line_total) AS revenue
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, category),
ranked AS (
  SELECT customer_id, category,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST) AS rn
  FROM cat),
cents AS (
  SELECT customer_id, total_orders, revenue, CAST(revenue * 100 AS HUGEINT) AS c FROM totals)
SELECT cu.customer_id, cu.customer_name, cu.city, t.total_orders,
       CAST(t.revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(sign(t.c) * ((2 * abs(t.c) + t.total_orders) // (2 * t.total_orders))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
       r.category AS top_category
FROM cents t
JOIN (SELECT DISTINCT customer_id, customer_name, city FROM customers) cu
  ON cu.customer_id = t.customer_id
JOIN ranked r ON r.customer_id = t.customer_id AND r.rn = 1
),
a AS (
WITH o AS (SELECT DISTINCT * FROM (SELECT order_id, customer_id, order_date, status FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
           ORDER BY priority DESC, changed_at DESC NULLS LAST, received_at DESC NULLS LAST,
                    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM (SELECT order_id, customer_id, order_date, status, 0 AS priority,
               CAST(NULL AS TIMESTAMPTZ) AS changed_at, CAST(NULL AS TIMESTAMPTZ) AS received_at
        FROM customer_orders
        UNION ALL
        SELECT order_id, customer_id, order_date, status, 1, changed_at, received_at FROM order_updates))
WHERE rn = 1)),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
lines AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, o.status,
         p.category, p.unit_price, i.quantity * p.unit_price AS line_total
  FROM i JOIN o ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
    AND i.quantity IS NOT NULL AND i.quantity <= 100)
, totals AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, SUM(line_total) AS revenue
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
cat AS (
  SELECT customer_id, category, SUM(line_total) AS revenue
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, category),
ranked AS (
  SELECT customer_id, category,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST) AS rn
  FROM cat),
cents AS (
  SELECT customer_id, total_orders, revenue, CAST(revenue * 100 AS HUGEINT) AS c FROM totals)
SELECT cu.customer_id, cu.customer_name, cu.city, t.total_orders,
       CAST(t.revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(sign(t.c) * ((2 * abs(t.c) + t.total_orders) // (2 * t.total_orders))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
       r.category AS top_category
FROM cents t
JOIN (SELECT DISTINCT customer_id, customer_name, city FROM customers) cu
  ON cu.customer_id = t.customer_id
JOIN ranked r ON r.customer_id = t.customer_id AND r.rn = 1
)
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'added' WHEN a.customer_id IS NULL THEN 'removed'
            ELSE 'updated' END AS change,
       b.total_orders AS total_orders_before, a.total_orders AS total_orders_after,
       b.total_revenue AS total_revenue_before, a.total_revenue AS total_revenue_after,
       b.top_category AS top_category_before, a.top_category AS top_category_after
FROM b FULL OUTER JOIN a ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR a.customer_id IS NULL
   OR b.customer_name IS DISTINCT FROM a.customer_name OR b.city IS DISTINCT FROM a.city
   OR b.total_orders IS DISTINCT FROM a.total_orders OR b.total_revenue IS DISTINCT FROM a.total_revenue
   OR b.avg_order_value IS DISTINCT FROM a.avg_order_value OR b.top_category IS DISTINCT FROM a.top_category
