-- The score threshold with the best F1 of each binary model.
WITH latest AS (
  SELECT model_name, example_id,
         max_by(struct_pack(score := score, prediction := prediction, label := label), struct_pack(a := scored_at, b := score IS NOT NULL, c := score, d := prediction, e := label)) AS s
  FROM scores GROUP BY model_name, example_id
), l AS (SELECT model_name, example_id, s.score AS score, s.prediction AS prediction, s.label AS label FROM latest), v AS (
  SELECT model_name, score, label FROM l WHERE score IS NOT NULL AND NOT isnan(score) AND label IS NOT NULL
), ok AS (
  SELECT model_name FROM v GROUP BY model_name HAVING bool_and(label IN (0, 1)) AND count(DISTINCT label) = 2
), called AS (
  SELECT s.model_name, s.score AS threshold,
         count(*) FILTER (WHERE v.label = 1 AND v.score >= s.score) AS tp, count(*) FILTER (WHERE v.label = 0 AND v.score >= s.score) AS fp,
         count(*) FILTER (WHERE v.label = 1 AND v.score < s.score) AS fn
  FROM (SELECT DISTINCT model_name, score FROM v) s JOIN ok USING (model_name) JOIN v ON v.model_name = s.model_name GROUP BY ALL
), ranked AS (
  SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1, row_number() OVER (PARTITION BY model_name ORDER BY 2 * tp / (2 * tp + fp + fn) DESC, threshold DESC) AS r FROM called
)
SELECT model_name, threshold, tp / (tp + fp) AS precision, tp / (tp + fn) AS recall, f1 FROM ranked WHERE r = 1
