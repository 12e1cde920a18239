WITH r AS (SELECT *, count(*) FILTER (event_type <> 'fail') OVER (PARTITION BY user_id ORDER BY event_time, seq) AS run FROM login_log)
SELECT s.user_id, s.seq AS login_seq, s.event_time AS login_time, CAST(count(*) AS INTEGER) AS fails, min(f.event_time) AS first_fail_time
FROM r s JOIN r f ON f.user_id = s.user_id AND s.event_type = 'success' AND f.event_type = 'fail' AND f.run = s.run - 1 AND s.event_time - f.event_time < 600
GROUP BY s.user_id, s.seq, s.event_time HAVING count(*) >= 2
