-- Exact ROC AUC (the binned estimate must be within 0.01 of it).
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
)
SELECT m.model_name,
       CASE WHEN t.n_pos > 0 AND t.n_neg > 0 AND t.is_binary THEN coalesce(p.wins, 0) / (t.n_pos * t.n_neg) END AS auc
FROM (SELECT DISTINCT model_name FROM scores) m LEFT JOIN tot t USING (model_name) LEFT JOIN pairs p USING (model_name)
