SELECT id, make_timestamp((ts // 300000) * 300000 * 1000) AS window_start,
       make_timestamp(((ts // 300000) + 1) * 300000 * 1000) AS window_end, count(*)::BIGINT AS cnt
FROM sensor_readings GROUP BY id, ts // 300000
