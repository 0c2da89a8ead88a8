-- Stored entries divided by the example's largest absolute value (zero keeps the values).
WITH e AS (SELECT DISTINCT example_id, dataset, label, size, indices, feature_values FROM examples), n AS (SELECT example_id, indices, feature_values, list_max(list_transform(feature_values, lambda x: abs(x))) AS m FROM e)
SELECT example_id, CAST(unnest(indices) AS INTEGER) AS feature,
       unnest(list_transform(feature_values, lambda x: CASE WHEN m = 0 THEN x ELSE x / m END)) AS value
FROM n
