WITH arr AS (
  SELECT epoch_us(arrival_time) AS t, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END AS a
  FROM text_lines),
tok AS (SELECT t, unnest(a) AS word FROM arr),
w AS (SELECT word, t, (t // 180000000 - k) * 180000000 AS ws FROM tok, range(0, 2) r(k))
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 360000000) AS window_end, count(*)::BIGINT AS cnt
FROM w WHERE t >= ws AND t < ws + 360000000 GROUP BY word, ws
