SELECT id || ',' || ts || ',' || coalesce(CAST(vc AS VARCHAR), '') AS value FROM sensor_readings WHERE id = 'ws_alder_000001'
