SELECT make_timestamp((ts // 86400) * 86400 * 1000000) AS day_start, province, ad_id, count(*)::BIGINT AS clicks
FROM ad_click_log GROUP BY ts // 86400, province, ad_id
