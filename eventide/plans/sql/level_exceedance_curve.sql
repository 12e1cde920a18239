WITH c AS (SELECT id, vc, count(*) OVER (PARTITION BY id ORDER BY vc DESC) AS reached, count(*) OVER (PARTITION BY id) AS n FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, p::INT AS percent, max(vc) AS vc FROM c, unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) t(p) WHERE 100 * reached >= p * n GROUP BY id, p
