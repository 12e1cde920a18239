SELECT count(DISTINCT user_id)::BIGINT AS unique_visitors FROM user_behavior WHERE behavior = 'pv'
