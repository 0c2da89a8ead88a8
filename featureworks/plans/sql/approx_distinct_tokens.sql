-- Exact distinct non-empty tokens per file (the estimate must be within 10%).
WITH docs AS (
  SELECT line_id, any_value(file_path) AS file_path, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), doc_tokens AS (
  SELECT file_path, unnest(CASE WHEN length(d) > 0 AND length(rtrim(d, ' ')) = 0 THEN []::VARCHAR[]
                              ELSE string_split(rtrim(d, ' '), ' ') END) AS token
  FROM (SELECT file_path, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS d FROM docs)
)
SELECT f.file_path, CAST(count(DISTINCT t.token) FILTER (WHERE t.token <> '') AS DOUBLE) AS n_distinct
FROM (SELECT DISTINCT file_path FROM docs) f LEFT JOIN doc_tokens t USING (file_path)
GROUP BY f.file_path
