WITH c AS (SELECT seq, value FROM switch_control)
SELECT r.seq, r.id,
       CASE (SELECT value FROM c WHERE c.seq < r.seq ORDER BY c.seq DESC LIMIT 1) WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END AS branch
FROM sensor_readings r
