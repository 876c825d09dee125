-- Distinct orders per stored status value and their share of all distinct orders.
SELECT status, COUNT(DISTINCT order_id) AS orders,
       CAST(COUNT(DISTINCT order_id) AS DOUBLE) / (SELECT COUNT(DISTINCT order_id) FROM customer_orders) AS share
FROM (SELECT DISTINCT order_id, status FROM customer_orders) GROUP BY status
