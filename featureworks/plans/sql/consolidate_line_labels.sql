-- Majority label per corpus line over distinct non-null votes, ties to the smaller label.
WITH v AS (
  SELECT DISTINCT * FROM line_labels WHERE label IS NOT NULL AND line_id IN (SELECT line_id FROM corpus_lines)
), c AS (
  SELECT line_id, label, count(*) AS votes FROM v GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY votes DESC, label) AS rn, sum(votes) OVER (PARTITION BY line_id) AS n_votes FROM c
)
SELECT line_id, label, CAST(n_votes AS BIGINT) AS n_votes, CAST(votes AS BIGINT) AS n_agree FROM r WHERE rn = 1
