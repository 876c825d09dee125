-- Orders with the change feed applied: each order takes its latest change.
SELECT order_id, customer_id, order_date, status FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
           ORDER BY priority DESC, changed_at DESC NULLS LAST, received_at DESC NULLS LAST,
                    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM (SELECT order_id, customer_id, order_date, status, 0 AS priority,
               CAST(NULL AS TIMESTAMPTZ) AS changed_at, CAST(NULL AS TIMESTAMPTZ) AS received_at
        FROM customer_orders
        UNION ALL
        SELECT order_id, customer_id, order_date, status, 1, changed_at, received_at FROM order_updates))
WHERE rn = 1
