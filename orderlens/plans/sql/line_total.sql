-- Distinct order lines with category, unit price and exact line total.
WITH i AS (SELECT DISTINCT * FROM order_items), p AS (SELECT DISTINCT * FROM products)
SELECT i.item_id, i.order_id, i.product_id, i.quantity, p.category, p.unit_price,
       i.quantity * p.unit_price AS line_total
FROM i JOIN p ON p.product_id = i.product_id
