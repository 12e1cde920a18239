WITH r AS (SELECT id, seq, ts, vc, vc >= 60 AS a, vc < 60 AS b FROM sensor_readings WHERE vc IS NOT NULL),
n AS (SELECT *, lead(seq) OVER w AS n_seq, lead(ts) OVER w AS n_ts, lead(a) OVER w AS n_a, lead(b) OVER w AS n_b
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
s AS (SELECT *, CASE WHEN n_seq IS NOT NULL AND n_ts - ts < 120000 AND n_b THEN 'matched'
                     WHEN n_seq IS NOT NULL AND n_ts - ts < 120000 THEN NULL ELSE 'timeout' END AS status FROM n WHERE a)
SELECT id, seq AS a_seq, status, CASE WHEN status = 'matched' THEN n_seq END AS b_seq,
       CASE WHEN status = 'timeout' THEN ts + 120000 END AS timeout_at FROM s WHERE status IS NOT NULL
