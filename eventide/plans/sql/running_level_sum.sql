SELECT seq, id, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
