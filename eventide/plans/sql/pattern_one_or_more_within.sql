WITH h AS (SELECT id, seq, ts, vc, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS r
           FROM sensor_readings WHERE vc IS NOT NULL AND vc >= 60)
SELECT x.id, x.seq AS first_seq, y.seq AS last_seq, CAST(y.r - x.r + 1 AS INTEGER) AS len
FROM h x JOIN h y ON x.id = y.id AND y.r >= x.r AND y.ts - x.ts < 60000
