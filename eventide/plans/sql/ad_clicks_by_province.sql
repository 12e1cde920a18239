SELECT province, ad_id, count(*)::BIGINT AS clicks FROM ad_click_log GROUP BY province, ad_id
