WITH o AS (SELECT *, row_number() OVER w AS pos,
                  sum(CASE WHEN event_type <> 'fail' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS run
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)),
f AS (SELECT * FROM o WHERE event_type = 'fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, a.event_time AS first_time, b.event_time AS last_time,
       CAST(b.pos - a.pos + 1 AS INTEGER) AS fails
FROM f a JOIN f b ON a.user_id = b.user_id AND a.run = b.run AND b.pos > a.pos AND b.event_time - a.event_time < 2
