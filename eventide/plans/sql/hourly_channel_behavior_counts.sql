SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp(((ts // 3600000) + 1) * 3600000 * 1000) AS window_end, channel, behavior, count(*)::BIGINT AS cnt
FROM marketing_events GROUP BY ts // 3600000, channel, behavior
