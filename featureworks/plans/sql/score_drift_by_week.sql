-- Largest difference between the cumulative distributions of a week's scores and those of the model's first week.
WITH v AS (
  SELECT model_name, score, CAST(date_trunc('week', CAST(scored_at AS TIMESTAMP)) AS DATE) AS week
  FROM (SELECT DISTINCT * FROM scores) WHERE score IS NOT NULL AND NOT isnan(score)
), weeks AS (
  SELECT model_name, week, count(*) AS n, min(week) OVER (PARTITION BY model_name) AS first FROM v GROUP BY model_name, week
), points AS (
  SELECT w.model_name, w.week, w.n, p.score, (SELECT count(*) FROM v WHERE v.model_name = w.model_name AND v.week = w.week AND v.score <= p.score) / w.n AS own,
         (SELECT count(*) FROM v WHERE v.model_name = w.model_name AND v.week = w.first AND v.score <= p.score) / f.n AS base
  FROM weeks w JOIN weeks f ON f.model_name = w.model_name AND f.week = w.first
  JOIN (SELECT DISTINCT model_name, week, score FROM v) p ON p.model_name = w.model_name AND p.week IN (w.week, w.first)
)
SELECT model_name, week, CAST(n AS BIGINT) AS n, max(abs(own - base)) AS distance FROM points GROUP BY ALL
