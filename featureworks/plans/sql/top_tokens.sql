-- The 100 most frequent non-empty tokens, ties by token.
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), doc_tokens AS (
  SELECT line_id, unnest(CASE WHEN length(d) > 0 AND length(rtrim(d, ' ')) = 0 THEN []::VARCHAR[]
                              ELSE string_split(rtrim(d, ' '), ' ') END) AS token
  FROM (SELECT line_id, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS d FROM docs)
), c AS (
  SELECT token, CAST(count(*) AS BIGINT) AS n FROM doc_tokens WHERE token <> '' GROUP BY token
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM c ORDER BY n DESC, token LIMIT 100
