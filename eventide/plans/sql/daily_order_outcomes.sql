WITH n AS (SELECT *, lead(event_type) OVER w AS n_type, lead(event_time) OVER w AS n_time, lead(seq) OVER w AS n_seq
           FROM order_log WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)),
c AS (SELECT *, CASE WHEN n_seq IS NOT NULL AND n_time - event_time < 900 AND n_type = 'pay' THEN 'paid'
                     WHEN n_seq IS NOT NULL AND n_time - event_time < 900 THEN NULL ELSE 'timeout' END AS status
      FROM n WHERE event_type = 'create')
SELECT make_timestamp((event_time // 86400) * 86400 * 1000000) AS day_start,
       count(*) FILTER (WHERE status = 'paid')::BIGINT AS paid, count(*) FILTER (WHERE status = 'timeout')::BIGINT AS timed_out
FROM c WHERE status IS NOT NULL GROUP BY event_time // 86400
