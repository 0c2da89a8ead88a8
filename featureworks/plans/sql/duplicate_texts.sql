-- Texts carried by two or more distinct line ids.
WITH rows AS (
  SELECT line_id, any_value(file_path) AS file_path, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
)
SELECT text, CAST(count(*) AS BIGINT) AS n_line_ids, CAST(count(DISTINCT file_path) AS BIGINT) AS n_files, min(line_id) AS min_line_id
FROM rows GROUP BY text HAVING count(*) >= 2
