WITH p AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
n AS (SELECT item_id, count(*) AS buyers FROM p GROUP BY item_id),
c AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS common_buyers FROM p a JOIN p b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT c.*, common_buyers / (x.buyers + y.buyers - common_buyers) AS similarity FROM c JOIN n x ON x.item_id = c.item_id JOIN n y ON y.item_id = other_item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS rk FROM s)
SELECT item_id, rk::INT AS rank, other_item_id, common_buyers, similarity FROM r WHERE rk <= 10
