SELECT seq, id, ts, vc, make_timestamp((ts // 1000) * 1000000) AS t FROM sensor_readings
