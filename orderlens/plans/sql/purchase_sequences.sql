-- Sequences of two to four categories; for each customer the earliest day on which one is complete.
WITH bought AS (
  SELECT DISTINCT o.customer_id, o.order_date AS day, p.category
  FROM order_items i JOIN customer_orders o USING (order_id) JOIN products p USING (product_id)
  WHERE o.status <> 'cancelled' AND i.quantity <= 100
    AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL AND p.category IS NOT NULL),
one AS (SELECT customer_id, [category] AS sequence, min(day) AS day FROM bought GROUP BY ALL),
two AS (SELECT a.customer_id, list_append(sequence, category) AS sequence, min(b.day) AS day
        FROM one a JOIN bought b ON a.customer_id = b.customer_id AND b.day > a.day GROUP BY ALL),
three AS (SELECT a.customer_id, list_append(sequence, category) AS sequence, min(b.day) AS day
          FROM two a JOIN bought b ON a.customer_id = b.customer_id AND b.day > a.day GROUP BY ALL),
four AS (SELECT a.customer_id, list_append(sequence, category) AS sequence, min(b.day) AS day
         FROM three a JOIN bought b ON a.customer_id = b.customer_id AND b.day > a.day GROUP BY ALL)
SELECT sequence, count(*) AS customers, count(*) / (SELECT count(DISTINCT customer_id) FROM bought) AS share
FROM (FROM two UNION ALL FROM three UNION ALL FROM four) GROUP BY sequence HAVING share >= 0.05
