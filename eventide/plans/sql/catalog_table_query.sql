SELECT seq, id, ts, vc, arrival_time FROM sensor_readings
