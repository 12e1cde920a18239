WITH r AS (SELECT id, seq, ts, vc, vc >= 60 AS a, vc < 60 AS b FROM sensor_readings WHERE vc IS NOT NULL),
n AS (SELECT *, lead(seq) OVER w AS n_seq, lead(ts) OVER w AS n_ts, lead(a) OVER w AS n_a, lead(b) OVER w AS n_b
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq AS first_seq, n_seq AS last_seq FROM n WHERE a AND n_a
