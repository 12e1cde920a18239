WITH n AS (SELECT id, seq, ts, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, arg_min(seq, n) AS first_seq, arg_min(ts, n) AS ts, sum(vc::BIGINT)::BIGINT AS vc_sum
FROM n GROUP BY id, (n - 1) // 3 HAVING count(*) = 3
