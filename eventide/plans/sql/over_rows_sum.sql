SELECT seq, id, ts, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::BIGINT AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
