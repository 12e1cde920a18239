SELECT seq, id, avg(vc::DOUBLE) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS vc_avg
FROM sensor_readings WHERE vc IS NOT NULL
