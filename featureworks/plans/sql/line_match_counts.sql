-- Lines containing 'a' and lines containing 'b', over distinct corpus rows.
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), lines AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line FROM docs
)
SELECT needle, CAST(count_if(contains(line, needle)) AS BIGINT) AS n_matching, CAST(count(*) AS BIGINT) AS n_rows
FROM lines CROSS JOIN (VALUES ('a'), ('b')) AS n(needle)
GROUP BY needle
