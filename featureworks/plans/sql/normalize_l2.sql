-- Stored entries divided by the example's Euclidean norm (a zero norm keeps the values).
WITH e AS (SELECT DISTINCT example_id, dataset, label, size, indices, feature_values FROM examples), n AS (SELECT example_id, indices, feature_values, sqrt(list_sum(list_transform(feature_values, lambda x: x * x))) AS norm FROM e)
SELECT example_id, CAST(unnest(indices) AS INTEGER) AS feature,
       unnest(list_transform(feature_values, lambda x: CASE WHEN norm = 0 THEN x ELSE x / norm END)) AS value
FROM n
