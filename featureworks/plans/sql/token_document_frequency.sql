-- Documents containing each non-empty token, and its total occurrences.
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), doc_tokens AS (
  SELECT line_id, unnest(CASE WHEN length(d) > 0 AND length(rtrim(d, ' ')) = 0 THEN []::VARCHAR[]
                              ELSE string_split(rtrim(d, ' '), ' ') END) AS token
  FROM (SELECT line_id, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS d FROM docs)
)
SELECT token, CAST(count(DISTINCT line_id) AS BIGINT) AS n_docs, CAST(count(*) AS BIGINT) AS n_occurrences
FROM doc_tokens WHERE token <> '' GROUP BY token
