SELECT id, seq, ts, vc FROM sensor_readings WHERE vc IS NOT NULL AND ((vc >= 60 AND vc <= 100) OR ts >= 1774742400000)
