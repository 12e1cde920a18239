WITH n AS (SELECT id, seq, vc, row_number() OVER w AS n,
                  sum(vc::BIGINT) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s,
                  count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c
           FROM sensor_readings WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq AS end_seq, CAST(c AS INTEGER) AS rows, s::BIGINT AS vc_sum FROM n WHERE n % 2 = 0
