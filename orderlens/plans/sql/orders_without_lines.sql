-- Non-cancelled orders with no surviving line; has_lines tells whether they have any line.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
lines AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, o.status,
         p.category, p.unit_price, i.quantity * p.unit_price AS line_total
  FROM i JOIN o ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
    AND i.quantity IS NOT NULL AND i.quantity <= 100)
SELECT DISTINCT o.order_id, o.customer_id, o.status,
       EXISTS (SELECT 1 FROM order_items x WHERE x.order_id = o.order_id) AS has_lines
FROM o
WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
  AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.order_id = o.order_id)
