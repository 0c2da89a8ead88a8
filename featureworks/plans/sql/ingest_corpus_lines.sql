-- One row per line id, values unchanged.
SELECT DISTINCT line_id, file_path, line_no, text, file_modified_at, ingested_at FROM corpus_lines
