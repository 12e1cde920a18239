SELECT id, avg(vc::DOUBLE) AS vc_avg FROM sensor_readings GROUP BY id
