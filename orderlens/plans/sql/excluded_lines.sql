-- Lines of existing orders dropped by the analytics, with their reasons.
WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT order_id, status FROM customer_orders),
f AS (
  SELECT i.item_id, i.order_id, o.status, i.quantity,
         coalesce(o.status = 'cancelled', false) AS is_cancelled,
         coalesce(i.quantity > 100, false) AS over_limit,
         (o.status IS NULL OR i.quantity IS NULL) AS has_null
  FROM i JOIN o ON i.order_id = o.order_id)
SELECT * FROM f WHERE is_cancelled OR over_limit OR has_null
