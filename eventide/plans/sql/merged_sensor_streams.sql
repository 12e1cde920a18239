WITH m AS (SELECT seq, line, regexp_full_match(line, '([^,]+),(-?[0-9]+),(-?[0-9]+)') AS ok FROM sensor_lines),
p AS (SELECT seq,
             regexp_extract(line, '^([^,]+),(-?[0-9]+),(-?[0-9]+)$', 1) AS id,
             TRY_CAST(regexp_extract(line, '^([^,]+),(-?[0-9]+),(-?[0-9]+)$', 2) AS BIGINT) AS ts,
             TRY_CAST(regexp_extract(line, '^([^,]+),(-?[0-9]+),(-?[0-9]+)$', 3) AS INTEGER) AS vc
      FROM m WHERE ok)
SELECT 'readings' AS source, seq, id, ts, vc FROM sensor_readings
UNION ALL
SELECT 'lines' AS source, seq, id, ts, vc FROM p WHERE ts IS NOT NULL AND vc IS NOT NULL
