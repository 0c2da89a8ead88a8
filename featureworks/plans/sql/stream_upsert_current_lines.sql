-- Current version of each (file_path, line_no) as kept by the stream: latest file_modified_at, then ingested_at, then line_id.
WITH d AS (SELECT DISTINCT * FROM corpus_lines), r AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY file_modified_at DESC, ingested_at DESC, line_id DESC) AS rn FROM d
)
SELECT file_path, line_no, line_id, text, file_modified_at FROM r WHERE rn = 1
