SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp(((ts // 3600) + 1) * 3600 * 1000000) AS window_end, count(*)::BIGINT AS page_views
FROM user_behavior WHERE behavior = 'pv' GROUP BY ts // 3600
