-- Stored entries divided by their feature's standard deviation (0 where it is 0 or null).
WITH e AS (SELECT DISTINCT example_id, dataset, label, size, indices, feature_values FROM examples), d AS (
  SELECT example_id, dataset, unnest(range(size)) AS feature, unnest(list_transform(range(size), lambda i: coalesce(feature_values[list_position(indices, i)], 0.0))) AS value FROM e
), mom AS (
  SELECT dataset, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std FROM d GROUP BY ALL
), s AS (
  SELECT example_id, dataset, unnest(indices) AS feature, unnest(feature_values) AS value FROM e
)
SELECT example_id, CAST(s.feature AS INTEGER) AS feature,
       CASE WHEN mom.std IS NULL OR mom.std = 0 THEN 0.0 ELSE value / mom.std END AS value
FROM s JOIN mom ON s.dataset = mom.dataset AND s.feature = mom.feature
