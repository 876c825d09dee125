-- Emails held by two or more distinct customer ids, compared exactly.
SELECT email, COUNT(DISTINCT customer_id) AS customers
FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(DISTINCT customer_id) >= 2
