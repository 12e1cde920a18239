SELECT seq, '{"id":' || to_json(id) || ',"ts":' || ts || CASE WHEN vc IS NULL THEN '' ELSE ',"vc":' || vc END || '}' AS value FROM sensor_readings
