WITH w AS (SELECT id, ts, (ts // 180000 - k) * 180000 AS ws FROM sensor_readings, range(0, 2) r(k))
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 360000) * 1000) AS window_end, count(*)::BIGINT AS cnt
FROM w WHERE ts >= ws AND ts < ws + 360000 GROUP BY id, ws
