SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS vc
FROM sensor_readings WHERE vc IS NOT NULL
