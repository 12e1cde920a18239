WITH r AS (SELECT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL),
p AS (SELECT a.seq, a.id, b.vc, row_number() OVER (PARTITION BY a.seq ORDER BY b.vc DESC, b.seq) AS rk
      FROM r a JOIN r b ON a.id = b.id AND b.seq <= a.seq)
SELECT seq, id, list(vc ORDER BY rk) AS top3 FROM p WHERE rk <= 3 GROUP BY seq, id
