-- Each example as a dense array with its implicit zeros.
WITH e AS (SELECT DISTINCT example_id, dataset, label, size, indices, feature_values FROM examples)
SELECT example_id, dataset, label, list_transform(range(size), lambda i: coalesce(feature_values[list_position(indices, i)], 0.0)) AS dense FROM e
