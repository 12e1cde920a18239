WITH arr AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS a
  FROM text_lines),
t AS (SELECT unnest(a) AS word FROM arr)
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word
