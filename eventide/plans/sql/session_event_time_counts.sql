WITH g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 180000 THEN 0 ELSE 1 END AS st FROM sensor_readings),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 180000) * 1000) AS session_end, count(*)::BIGINT AS cnt
FROM s GROUP BY id, sid
