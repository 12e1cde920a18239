WITH c AS (SELECT seq, id, ts, vc, (ts // 300000) * 300000 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS hi FROM sensor_readings),
s AS (SELECT *, CASE WHEN m IS NULL OR m - 180000 < ws + 300000 THEN 'on_time'
                     WHEN m - 180000 < ws + 300000 + 120000 THEN 'late_accepted' ELSE 'too_late' END AS status FROM c),
onw AS (SELECT id, ws, count(*) AS on_cnt FROM s WHERE status = 'on_time' GROUP BY id, ws),
fire AS (SELECT o.id, o.ws, (SELECT min(c.seq) FROM c WHERE c.hi - 180000 >= o.ws + 300000) AS fire_seq, o.on_cnt AS cnt FROM onw o),
late AS (SELECT s.id, s.ws, s.seq AS fire_seq,
                coalesce(o.on_cnt, 0) + row_number() OVER (PARTITION BY s.id, s.ws ORDER BY s.seq) AS cnt
         FROM s LEFT JOIN onw o ON o.id = s.id AND o.ws = s.ws WHERE s.status = 'late_accepted'),
u AS (SELECT * FROM fire UNION ALL SELECT * FROM late)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end, fire_seq, cnt::BIGINT AS cnt FROM u
