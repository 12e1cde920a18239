WITH r AS (SELECT id, seq, ts, vc, vc >= 60 AS a, vc < 60 AS b FROM sensor_readings WHERE vc IS NOT NULL),
n AS (SELECT *, lead(seq) OVER w AS n_seq, lead(ts) OVER w AS n_ts, lead(a) OVER w AS n_a, lead(b) OVER w AS n_b
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
na AS (SELECT n.*, (SELECT z.seq FROM r z WHERE z.id = n.id AND z.a AND (z.ts > n.ts OR (z.ts = n.ts AND z.seq > n.seq))
                    ORDER BY z.ts, z.seq LIMIT 1) AS na_seq FROM n)
SELECT p.id, p.seq AS a1_seq, p.n_seq AS b1_seq, q.seq AS a2_seq, q.n_seq AS b2_seq
FROM na p JOIN na q ON q.seq = p.na_seq WHERE p.a AND p.n_b AND q.n_b
