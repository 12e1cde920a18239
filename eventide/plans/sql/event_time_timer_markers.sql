SELECT 'row' AS kind, id, seq, ts AS fire_ts FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, id, NULL::BIGINT AS seq, ts + 5000 AS fire_ts FROM sensor_readings
