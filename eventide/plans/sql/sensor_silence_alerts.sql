WITH t AS (SELECT id, arrival_time AS last_time, lead(arrival_time) OVER (PARTITION BY id ORDER BY arrival_time) AS resumed_time
           FROM (SELECT DISTINCT id, arrival_time FROM sensor_readings))
SELECT id, last_time, last_time + INTERVAL 12 HOUR AS alert_time, resumed_time FROM t
WHERE coalesce(resumed_time, (SELECT max(arrival_time) FROM sensor_readings)) >= last_time + INTERVAL 12 HOUR
