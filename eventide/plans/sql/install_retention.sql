WITH i AS (SELECT user_id, min(ts) // 86400000 AS d FROM marketing_events WHERE behavior = 'install' GROUP BY user_id),
a AS (SELECT DISTINCT user_id, ts // 86400 AS day FROM user_behavior)
SELECT make_timestamp(d * 86400000000) AS install_day, (day - d)::INT AS days_since, any_value(installed) AS installed, count(*) AS active
FROM i JOIN a USING (user_id) JOIN (SELECT d, count(*) AS installed FROM i GROUP BY d) USING (d) WHERE day >= d GROUP BY d, day
