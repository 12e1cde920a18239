SELECT id, make_timestamp((ts // 180000) * 180000 * 1000) AS window_start,
       make_timestamp(((ts // 180000) + 1) * 180000 * 1000) AS window_end, sum(vc::BIGINT)::BIGINT AS vc_sum
FROM sensor_readings GROUP BY id, ts // 180000
