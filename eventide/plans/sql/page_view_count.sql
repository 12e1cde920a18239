SELECT count(*)::BIGINT AS page_views FROM user_behavior WHERE behavior = 'pv'
