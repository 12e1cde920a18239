WITH p AS (SELECT tx_id, count(DISTINCT (order_id, event_time)) AS d, count(*) AS n, min(event_time) AS t FROM order_log
           WHERE event_type = 'pay' AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, count(DISTINCT (pay_channel, event_time)) AS d, count(*) AS n, min(event_time) AS t FROM receipt_log WHERE tx_id <> '' GROUP BY tx_id)
SELECT tx_id, coalesce(p.d, 0) AS payments, coalesce(r.d, 0) AS receipts,
       (coalesce(p.n, 0) + coalesce(r.n, 0) - coalesce(p.d, 0) - coalesce(r.d, 0))::BIGINT AS redelivered, r.t - p.t AS lag_seconds,
       CASE WHEN r.d IS NULL THEN 'missing_receipt' WHEN p.d IS NULL THEN 'missing_payment' WHEN greatest(p.d, r.d) > 1 THEN 'repeated' ELSE 'settled' END AS status
FROM p FULL JOIN r USING (tx_id)
