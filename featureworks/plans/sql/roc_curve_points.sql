-- One ROC point per distinct score of each binary model, plus the origin.
WITH latest AS (
  SELECT model_name, example_id,
         max_by(struct_pack(score := score, prediction := prediction, label := label), struct_pack(a := scored_at, b := score IS NOT NULL, c := score, d := prediction, e := label)) AS s
  FROM scores GROUP BY model_name, example_id
), l AS (SELECT model_name, example_id, s.score AS score, s.prediction AS prediction, s.label AS label FROM latest), v AS (SELECT * FROM l WHERE score IS NOT NULL AND label IS NOT NULL),
tot AS (
  SELECT model_name, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         bool_and(label IN (0, 1)) AS is_binary FROM v GROUP BY model_name
), pairs AS (
  SELECT p.model_name, sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS wins
  FROM v p JOIN v q ON p.model_name = q.model_name AND p.label = 1 AND q.label = 0 GROUP BY p.model_name
), ok AS (SELECT * FROM tot WHERE n_pos > 0 AND n_neg > 0 AND is_binary),
pts AS (
  SELECT v.model_name, s.score AS threshold,
         count(*) FILTER (WHERE v.label = 0 AND v.score >= s.score) / any_value(ok.n_neg) AS fpr,
         count(*) FILTER (WHERE v.label = 1 AND v.score >= s.score) / any_value(ok.n_pos) AS tpr
  FROM (SELECT DISTINCT model_name, score FROM v) s JOIN v USING (model_name) JOIN ok USING (model_name)
  GROUP BY v.model_name, s.score
)
SELECT model_name, threshold, CAST(fpr AS DOUBLE) AS fpr, CAST(tpr AS DOUBLE) AS tpr FROM pts
UNION ALL SELECT model_name, NULL, 0.0, 0.0 FROM ok
