SELECT seq, id, vc, CASE WHEN vc > 5 THEN 'side' ELSE 'main' END AS output FROM sensor_readings
