SELECT seq, id, vc FROM sensor_readings
