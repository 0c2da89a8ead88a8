-- Rows per model, true label and predicted label.
WITH latest AS (
  SELECT model_name, example_id,
         max_by(struct_pack(score := score, prediction := prediction, label := label), struct_pack(a := scored_at, b := score IS NOT NULL, c := score, d := prediction, e := label)) AS s
  FROM scores GROUP BY model_name, example_id
), l AS (SELECT model_name, example_id, s.score AS score, s.prediction AS prediction, s.label AS label FROM latest)
SELECT model_name, label, prediction, CAST(count(*) AS BIGINT) AS n
FROM l WHERE prediction IS NOT NULL AND label IS NOT NULL GROUP BY ALL
