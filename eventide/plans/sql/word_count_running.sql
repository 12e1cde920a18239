WITH arr AS (
  SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END AS a
  FROM text_lines),
t AS (SELECT seq, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS word FROM arr)
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING)::BIGINT AS cnt FROM t
