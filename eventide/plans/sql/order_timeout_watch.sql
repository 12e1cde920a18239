WITH n AS (SELECT *, lead(event_type) OVER w AS n_type, lead(event_time) OVER w AS n_time, lead(seq) OVER w AS n_seq
           FROM order_log WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)),
c AS (SELECT *, CASE WHEN n_seq IS NOT NULL AND n_time - event_time < 900 AND n_type = 'pay' THEN 'paid'
                     WHEN n_seq IS NOT NULL AND n_time - event_time < 900 THEN NULL ELSE 'timeout' END AS status
      FROM n WHERE event_type = 'create')
SELECT order_id, seq AS create_seq, event_time AS create_time, status,
       CASE WHEN status = 'paid' THEN n_seq END AS pay_seq, CASE WHEN status = 'paid' THEN n_time END AS pay_time,
       CASE WHEN status = 'timeout' THEN event_time + 900 END AS timeout_at
FROM c WHERE status IS NOT NULL
