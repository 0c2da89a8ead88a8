-- Mean and sample standard deviation of every feature, implicit zeros included.
WITH e AS (SELECT DISTINCT example_id, dataset, label, size, indices, feature_values FROM examples), d AS (
  SELECT example_id, dataset, unnest(range(size)) AS feature, unnest(list_transform(range(size), lambda i: coalesce(feature_values[list_position(indices, i)], 0.0))) AS value FROM e
), mom AS (
  SELECT dataset, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std FROM d GROUP BY ALL
)
SELECT dataset, CAST(feature AS INTEGER) AS feature, CAST(n AS BIGINT) AS n, mean, std FROM mom
