-- Non-null order statuses outside the four allowed values, with their rows.
SELECT status, COUNT(*) AS rows FROM customer_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'shipped', 'processing', 'cancelled')
GROUP BY status
