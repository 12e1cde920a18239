WITH s AS (SELECT seq, id, vc, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS s,
                  row_number() OVER (PARTITION BY id ORDER BY seq) AS n
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, true AS is_add, s AS vc_sum FROM s
UNION ALL
SELECT seq, id, false AS is_add, s - vc AS vc_sum FROM s WHERE n > 1
