SELECT 'row' AS kind, id, seq, make_timestamp(epoch_us(arrival_time)) AS fire_time FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, id, NULL::BIGINT AS seq, make_timestamp(epoch_us(arrival_time) + 5000000) AS fire_time FROM sensor_readings
