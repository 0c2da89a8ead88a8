-- Each document's five tokens with the highest count * ln((m+1)/(n_docs+1)).
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), doc_tokens AS (
  SELECT line_id, unnest(CASE WHEN length(d) > 0 AND length(rtrim(d, ' ')) = 0 THEN []::VARCHAR[]
                              ELSE string_split(rtrim(d, ' '), ' ') END) AS token
  FROM (SELECT line_id, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS d FROM docs)
), c AS (
  SELECT line_id, token, count(*) AS n FROM doc_tokens WHERE token <> '' GROUP BY ALL
), nd AS (
  SELECT token, count(*) AS n_docs FROM c GROUP BY token
), s AS (
  SELECT line_id, token, n * ln(((SELECT count(*) FROM docs) + 1.0) / (n_docs + 1.0)) AS score FROM c JOIN nd USING (token)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, token) AS rank FROM s
)
SELECT line_id, CAST(rank AS INTEGER) AS rank, token, score FROM r WHERE rank <= 5
