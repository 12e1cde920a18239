WITH r AS (SELECT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL),
p AS (SELECT a.seq, a.id, b.seq AS max_seq, b.ts, b.vc,
             row_number() OVER (PARTITION BY a.seq ORDER BY b.vc DESC, b.seq ASC) AS rk
      FROM r a JOIN r b ON a.id = b.id AND b.seq <= a.seq)
SELECT seq, id, max_seq, ts, vc FROM p WHERE rk = 1
