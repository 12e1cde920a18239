SELECT id, sum(vc::BIGINT)::BIGINT AS vc_sum FROM sensor_readings GROUP BY id
