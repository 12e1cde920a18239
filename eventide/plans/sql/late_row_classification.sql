WITH c AS (SELECT seq, id, ts, vc, (ts // 300000) * 300000 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS hi FROM sensor_readings),
s AS (SELECT *, CASE WHEN m IS NULL OR m - 180000 < ws + 300000 THEN 'on_time'
                     WHEN m - 180000 < ws + 300000 + 120000 THEN 'late_accepted' ELSE 'too_late' END AS status FROM c)
SELECT seq, id, make_timestamp(ws * 1000) AS window_start, status FROM s
