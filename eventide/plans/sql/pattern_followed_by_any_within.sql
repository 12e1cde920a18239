WITH a AS (SELECT id, seq, ts FROM sensor_readings WHERE vc IS NOT NULL AND vc >= 60),
b AS (SELECT id, seq, ts FROM sensor_readings WHERE vc IS NOT NULL AND vc < 60)
SELECT a.id, a.seq AS a_seq, b.seq AS b_seq
FROM a JOIN b ON a.id = b.id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq)) AND b.ts - a.ts < 60000
