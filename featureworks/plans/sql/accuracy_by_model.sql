-- Share of correct predictions over each model's latest scores.
WITH latest AS (
  SELECT model_name, example_id,
         max_by(struct_pack(score := score, prediction := prediction, label := label), struct_pack(a := scored_at, b := score IS NOT NULL, c := score, d := prediction, e := label)) AS s
  FROM scores GROUP BY model_name, example_id
), l AS (SELECT model_name, example_id, s.score AS score, s.prediction AS prediction, s.label AS label FROM latest)
SELECT model_name, CAST(count(*) FILTER (WHERE prediction IS NOT NULL AND label IS NOT NULL) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / nullif(count(*) FILTER (WHERE prediction IS NOT NULL AND label IS NOT NULL), 0) AS accuracy
FROM l GROUP BY model_name
