WITH arr AS (
  SELECT seq, epoch_us(arrival_time) AS t, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END AS a
  FROM text_lines),
tok AS (SELECT seq, t, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS word FROM arr),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY word ORDER BY t, seq, pos) <= 300000000 THEN 0 ELSE 1 END AS st FROM tok),
s AS (SELECT *, sum(st) OVER (PARTITION BY word ORDER BY t, seq, pos ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT word, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 300000000) AS session_end, count(*)::BIGINT AS cnt
FROM s GROUP BY word, sid
