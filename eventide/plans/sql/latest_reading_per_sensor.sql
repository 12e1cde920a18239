SELECT id, max(seq) AS last_seq, arg_max('{"id":' || to_json(id) || ',"ts":' || ts || CASE WHEN vc IS NULL THEN '' ELSE ',"vc":' || vc END || '}', seq) AS value FROM sensor_readings GROUP BY id
