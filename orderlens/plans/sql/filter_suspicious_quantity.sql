-- Distinct order lines with a non-null quantity of at most 100.
SELECT DISTINCT * FROM order_items WHERE quantity IS NOT NULL AND quantity <= 100
