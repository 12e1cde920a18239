WITH RECURSIVE b AS (
  SELECT user_id, ad_id, min(ts) AS ts FROM ad_click_log GROUP BY ALL
  UNION ALL
  SELECT b.user_id, b.ad_id, (SELECT min(c.ts) FROM ad_click_log c WHERE c.user_id = b.user_id AND c.ad_id = b.ad_id AND c.ts >= b.ts + 86400) FROM b WHERE b.ts IS NOT NULL),
c AS (SELECT ts // 86400 AS d, ad_id, count(*) AS clicks FROM ad_click_log GROUP BY ALL),
p AS (SELECT ts // 86400 AS d, ad_id, count(*) AS billed FROM b WHERE ts IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(d * 86400000000) AS day_start, ad_id, clicks, coalesce(billed, 0) AS billed FROM c LEFT JOIN p USING (d, ad_id)
