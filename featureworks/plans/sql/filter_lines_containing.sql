-- Corpus lines containing the literal 'a'.
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), arr AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS a FROM docs
), lines AS (
  SELECT line_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS line_index, unnest(a) AS line FROM arr
)
SELECT line_id, line_index, line FROM lines WHERE contains(line, 'a')
