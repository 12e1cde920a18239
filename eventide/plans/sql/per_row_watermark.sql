SELECT seq, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3000 - 1 AS watermark FROM sensor_readings
