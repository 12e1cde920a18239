SELECT CAST(seq AS VARCHAR) AS doc_id, '{"id":' || to_json(id) || ',"ts":' || ts || CASE WHEN vc IS NULL THEN '' ELSE ',"vc":' || vc END || '}' AS source FROM sensor_readings
