-- Distinct order lines with their order's customer, date and status.
WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM customer_orders)
SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, o.status
FROM i JOIN o ON i.order_id = o.order_id
