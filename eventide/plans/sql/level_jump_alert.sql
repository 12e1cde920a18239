WITH r AS (SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, vc, prev_vc, abs(vc - prev_vc) AS jump FROM r WHERE prev_vc IS NOT NULL AND abs(vc - prev_vc) > 10
