WITH h AS (SELECT id, seq, ts FROM sensor_readings WHERE vc IS NOT NULL AND vc >= 60)
SELECT x.id, x.seq AS first_seq, y.seq AS last_seq
FROM h x JOIN h y ON x.id = y.id AND (y.ts > x.ts OR (y.ts = x.ts AND y.seq > x.seq)) AND y.ts - x.ts < 60000
