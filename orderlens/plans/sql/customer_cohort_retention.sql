-- Per registration month and later month, the share of customers with a surviving order.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
lines AS (
  SELECT i.order_id, i.product_id, o.customer_id, o.order_date, i.quantity * p.unit_price AS line_total
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id)
  JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
  WHERE o.status <> 'cancelled' AND i.quantity <= 100),
known AS (SELECT DISTINCT customer_id, registration_date FROM customers),
cohorts AS (SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
            FROM known WHERE registration_date IS NOT NULL),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1),
months AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month + INTERVAL 1 MONTH,
             (SELECT date_trunc('month', MAX(order_date)) FROM lines), INTERVAL 1 MONTH)) AS DATE) AS order_month FROM sizes),
buyers AS (SELECT cohort_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(DISTINCT customer_id) AS buyers
           FROM lines JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, order_month, cohort_size, coalesce(buyers, 0) AS buyers,
       coalesce(buyers, 0) / CAST(cohort_size AS DOUBLE) AS retention
FROM months LEFT JOIN buyers USING (cohort_month, order_month)
