WITH r AS (SELECT id, seq, epoch_us(arrival_time) AS s, epoch_us(arrival_time) + vc::BIGINT * 1000000 AS e
           FROM sensor_readings WHERE vc > 0),
g AS (SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY id ORDER BY s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS st FROM r),
k AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY s, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min(s)) AS session_start, make_timestamp(max(e)) AS session_end, count(*)::BIGINT AS cnt FROM k GROUP BY id, sid
