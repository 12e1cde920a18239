WITH arr AS (SELECT seq, id, CASE WHEN id = '' THEN [''] WHEN rtrim(id, '_') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(id, '_'), '_') END AS a FROM sensor_readings)
SELECT seq, id, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS word FROM arr
