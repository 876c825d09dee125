-- Periods of one status per order; changes at the same time count as one, the latest received.
WITH last AS (
  SELECT order_id, changed_at, status FROM order_updates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id, changed_at ORDER BY received_at DESC, status DESC NULLS LAST) = 1),
marked AS (
  SELECT *, LAG(status) OVER w AS before, ROW_NUMBER() OVER w AS n FROM last
  WINDOW w AS (PARTITION BY order_id ORDER BY changed_at))
SELECT order_id, status, changed_at AS valid_from,
       LEAD(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to
FROM marked WHERE n = 1 OR status IS DISTINCT FROM before
