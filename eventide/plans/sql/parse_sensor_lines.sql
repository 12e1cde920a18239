WITH m AS (SELECT seq, line, regexp_full_match(line, '([^,]+),(-?[0-9]+),(-?[0-9]+)') AS ok FROM sensor_lines),
p AS (SELECT seq, ok,
             CASE WHEN ok THEN regexp_extract(line, '^([^,]+),(-?[0-9]+),(-?[0-9]+)$', 1) END AS id,
             CASE WHEN ok THEN TRY_CAST(regexp_extract(line, '^([^,]+),(-?[0-9]+),(-?[0-9]+)$', 2) AS BIGINT) END AS ts,
             CASE WHEN ok THEN TRY_CAST(regexp_extract(line, '^([^,]+),(-?[0-9]+),(-?[0-9]+)$', 3) AS INTEGER) END AS vc
      FROM m),
v AS (SELECT *, coalesce(ok AND ts IS NOT NULL AND vc IS NOT NULL, false) AS valid FROM p)
SELECT seq, valid, CASE WHEN valid THEN id END AS id, CASE WHEN valid THEN ts END AS ts, CASE WHEN valid THEN vc END AS vc FROM v
