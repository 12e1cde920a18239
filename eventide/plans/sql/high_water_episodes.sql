WITH r AS (SELECT * FROM sensor_readings WHERE vc IS NOT NULL),
m AS (SELECT *, CASE WHEN vc >= 75 THEN 1 WHEN vc < 60 THEN 0 END AS mark FROM r),
o AS (SELECT *, coalesce(last_value(mark IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq), 0) AS high FROM m),
e AS (SELECT *, lag(high, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS before FROM o),
g AS (SELECT *, sum(CASE WHEN high = 1 AND before = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq) AS k FROM e)
SELECT id, min(seq) AS start_seq, arg_min(arrival_time, seq) AS start_time,
       min(seq) FILTER (high = 0) AS end_seq, arg_min(arrival_time, seq) FILTER (high = 0) AS end_time,
       max(vc) FILTER (high = 1) AS peak, count(*) FILTER (high = 1) AS readings
FROM g WHERE k > 0 GROUP BY id, k
