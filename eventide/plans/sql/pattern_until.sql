WITH r AS (SELECT id, seq, ts, vc,
                  sum(CASE WHEN vc >= 90 THEN 1 ELSE 0 END) OVER w AS stretch,
                  sum(CASE WHEN vc < 90 THEN 1 ELSE 0 END) OVER w AS k
           FROM sensor_readings WHERE vc IS NOT NULL AND vc >= 60
           WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)),
l AS (SELECT * FROM r WHERE vc < 90)
SELECT x.id, x.seq AS first_seq, y.seq AS last_seq, CAST(y.k - x.k + 1 AS INTEGER) AS len
FROM l x JOIN l y ON x.id = y.id AND x.stretch = y.stretch AND y.k >= x.k + 1 AND y.ts - x.ts < 60000
