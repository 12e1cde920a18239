WITH w AS (SELECT (ts // 300 - k) * 300 AS s, item_id, count(*) AS n FROM user_behavior, range(12) t(k) WHERE behavior = 'pv' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY n DESC, item_id) AS rk FROM w)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end, rk::INT AS rank, item_id, n AS page_views FROM r WHERE rk <= 5
