SELECT seq, id, CAST(length(id) AS INTEGER) AS id_len FROM sensor_readings
