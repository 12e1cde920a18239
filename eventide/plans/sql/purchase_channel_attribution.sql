WITH b AS (SELECT row_number() OVER () AS k, user_id, ts FROM user_behavior WHERE behavior = 'buy'),
i AS (SELECT user_id, ts, min(channel) AS channel FROM marketing_events WHERE behavior = 'install' AND channel IS NOT NULL GROUP BY ALL),
c AS (SELECT b.k, arg_max(i.channel, i.ts) AS channel FROM b JOIN i ON i.user_id = b.user_id AND i.ts <= b.ts * 1000 GROUP BY b.k)
SELECT make_timestamp(b.ts // 86400 * 86400000000) AS day_start, c.channel, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM b LEFT JOIN c USING (k) GROUP BY 1, 2
