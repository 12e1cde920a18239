SELECT channel, behavior, count(*)::BIGINT AS cnt FROM marketing_events GROUP BY channel, behavior
