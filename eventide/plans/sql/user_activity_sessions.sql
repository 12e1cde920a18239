WITH a AS (SELECT user_id, ts * 1000 AS t, 1 AS k FROM user_behavior UNION ALL SELECT user_id, ts, 2 FROM marketing_events
           UNION ALL SELECT user_id, ts * 1000, 3 FROM ad_click_log UNION ALL SELECT user_id, event_time * 1000, 4 FROM login_log),
s AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS new FROM a),
g AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM s)
SELECT user_id, make_timestamp(min(t) * 1000) AS session_start, make_timestamp(max(t) * 1000) AS session_end,
       count(*) FILTER (k = 1) AS shop_events, count(*) FILTER (k = 2) AS store_events, count(*) FILTER (k = 3) AS ad_clicks, count(*) FILTER (k = 4) AS logins
FROM g GROUP BY user_id, n
