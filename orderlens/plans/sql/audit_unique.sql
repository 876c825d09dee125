-- Surplus rows per column declared unique: non-null rows minus distinct values.
SELECT 'customers' AS table_name, 'email' AS column_name,
       COUNT(email) - COUNT(DISTINCT email) AS violations
FROM customers
