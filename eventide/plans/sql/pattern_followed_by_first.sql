WITH r AS (SELECT id, seq, ts, vc >= 60 AS a FROM sensor_readings WHERE vc IS NOT NULL),
x AS (SELECT a1.id, a1.seq AS a_seq,
             (SELECT b.seq FROM r b WHERE b.id = a1.id AND NOT b.a AND (b.ts > a1.ts OR (b.ts = a1.ts AND b.seq > a1.seq))
              ORDER BY b.ts, b.seq LIMIT 1) AS b_seq
      FROM r a1 WHERE a1.a)
SELECT id, a_seq, b_seq FROM x WHERE b_seq IS NOT NULL
