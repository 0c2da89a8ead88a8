-- Every two models on the examples both have scored.
WITH latest AS (
  SELECT model_name, example_id,
         max_by(struct_pack(score := score, prediction := prediction, label := label), struct_pack(a := scored_at, b := score IS NOT NULL, c := score, d := prediction, e := label)) AS s
  FROM scores GROUP BY model_name, example_id
), l AS (SELECT model_name, example_id, s.score AS score, s.prediction AS prediction, s.label AS label FROM latest), v AS (
  SELECT model_name, example_id, prediction = label AS ok FROM l WHERE prediction IS NOT NULL AND label IS NOT NULL
), c AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE a.ok AND NOT b.ok) AS BIGINT) AS only_a, CAST(count(*) FILTER (WHERE b.ok AND NOT a.ok) AS BIGINT) AS only_b
  FROM v a JOIN v b ON a.example_id = b.example_id AND a.model_name < b.model_name GROUP BY ALL
)
SELECT *, CAST(power(only_a - only_b, 2) AS DOUBLE) / nullif(only_a + only_b, 0) AS statistic FROM c
