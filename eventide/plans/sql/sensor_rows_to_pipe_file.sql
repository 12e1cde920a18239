SELECT id, ts, vc FROM sensor_readings WHERE id = 'ws_alder_000001'
