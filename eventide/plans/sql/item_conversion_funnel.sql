WITH v AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT DISTINCT c.user_id, c.item_id, c.ts FROM user_behavior c JOIN v USING (user_id, item_id) WHERE c.behavior = 'cart' AND c.ts >= v.ts),
b AS (SELECT DISTINCT b.user_id, b.item_id FROM user_behavior b JOIN c USING (user_id, item_id) WHERE b.behavior = 'buy' AND b.ts >= c.ts)
SELECT item_id, count(DISTINCT user_id) AS viewers, (SELECT count(DISTINCT user_id) FROM c WHERE c.item_id = v.item_id) AS carters,
       (SELECT count(*) FROM b WHERE b.item_id = v.item_id) AS buyers
FROM v GROUP BY item_id
