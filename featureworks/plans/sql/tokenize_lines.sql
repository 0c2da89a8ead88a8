-- Tokens of every corpus line, split at single spaces after dropping trailing spaces.
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), arr AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS a FROM docs
), lines AS (
  SELECT line_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS line_index, unnest(a) AS line FROM arr
), toks AS (
  SELECT line_id, line_index,
         CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines
)
SELECT line_id, line_index, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token FROM toks
