WITH r AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id, ts),
h AS (SELECT id, unnest(range(min(ts) // 3600000, max(ts) // 3600000 + 1)) * 3600000 AS h FROM r GROUP BY id),
a AS (SELECT h.id, h.h, r.ts, r.vc FROM h ASOF JOIN r ON h.id = r.id AND h.h >= r.ts),
b AS (SELECT h.id, h.h, r.ts, r.vc FROM h ASOF JOIN r ON h.id = r.id AND h.h <= r.ts)
SELECT id, make_timestamp(h * 1000) AS hour, CASE WHEN a.ts = b.ts THEN a.vc ELSE a.vc + (b.vc - a.vc) * (h - a.ts) / (b.ts - a.ts) END AS level
FROM a JOIN b USING (id, h) WHERE b.ts - a.ts <= 6 * 3600000
