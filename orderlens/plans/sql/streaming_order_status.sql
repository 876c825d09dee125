-- Each order in the feed with its latest change.
SELECT order_id, customer_id, order_date, status, changed_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
           ORDER BY changed_at DESC, received_at DESC, customer_id DESC NULLS LAST,
                    order_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM order_updates)
WHERE rn = 1
