-- Distinct orders with their customer's name and city.
WITH o AS (SELECT DISTINCT * FROM customer_orders), c AS (SELECT DISTINCT * FROM customers)
SELECT o.order_id, o.customer_id, o.order_date, o.status, c.customer_name, c.city
FROM o JOIN c ON c.customer_id = o.customer_id
