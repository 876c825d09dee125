-- Distinct order lines with their product's name, category and price.
WITH i AS (SELECT DISTINCT * FROM order_items), p AS (SELECT DISTINCT * FROM products)
SELECT i.item_id, i.order_id, i.product_id, i.quantity, p.product_name, p.category, p.unit_price
FROM i JOIN p ON p.product_id = i.product_id
