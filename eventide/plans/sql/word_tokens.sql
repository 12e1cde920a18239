-- Tokens of every line: split on U+0020, trailing empty tokens dropped.
WITH arr AS (
  SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END AS a
  FROM text_lines)
SELECT seq, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS word FROM arr
