WITH w AS (SELECT id, ts, vc, (ts // 120000 - k) * 120000 AS ws FROM sensor_readings, range(0, 2) r(k))
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 180000) * 1000) AS window_end, sum(vc::BIGINT)::BIGINT AS vc_sum
FROM w WHERE ts >= ws AND ts < ws + 180000 GROUP BY id, ws
