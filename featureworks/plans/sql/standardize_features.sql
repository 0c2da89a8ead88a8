-- Every feature of every example centered and scaled (0 where the deviation is 0 or null).
WITH e AS (SELECT DISTINCT example_id, dataset, label, size, indices, feature_values FROM examples), d AS (
  SELECT example_id, dataset, unnest(range(size)) AS feature, unnest(list_transform(range(size), lambda i: coalesce(feature_values[list_position(indices, i)], 0.0))) AS value FROM e
), mom AS (
  SELECT dataset, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std FROM d GROUP BY ALL
)
SELECT example_id, CAST(d.feature AS INTEGER) AS feature,
       CASE WHEN mom.std IS NULL OR mom.std = 0 THEN 0.0 ELSE (value - mom.mean) / mom.std END AS value
FROM d JOIN mom ON d.dataset = mom.dataset AND d.feature = mom.feature
