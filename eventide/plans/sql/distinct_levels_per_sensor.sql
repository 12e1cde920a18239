SELECT id, vc, min(seq) AS first_seq, arg_min(ts, seq) AS ts FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id, vc
