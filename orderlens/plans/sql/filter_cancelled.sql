-- Distinct orders with a non-null status other than exactly 'cancelled'.
SELECT DISTINCT * FROM customer_orders WHERE status IS NOT NULL AND status <> 'cancelled'
