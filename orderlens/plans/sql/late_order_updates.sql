-- Feed rows received more than a day after they happened, and whether a newer change had already arrived.
WITH u AS (SELECT DISTINCT * FROM order_updates)
SELECT a.order_id, a.status, a.changed_at, a.received_at,
       CAST(floor((epoch_us(a.received_at) - epoch_us(a.changed_at)) / 1000000) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM u b WHERE b.order_id = a.order_id AND b.changed_at > a.changed_at
                                  AND b.received_at < a.received_at) AS superseded
FROM u a
WHERE epoch_us(a.received_at) - epoch_us(a.changed_at) > 86400000000
