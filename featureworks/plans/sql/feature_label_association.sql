-- Pearson's chi-square between each discrete feature's values and the labels, implicit zeros included.
WITH rows AS (
  SELECT DISTINCT example_id, dataset, label, indices, feature_values FROM examples
  WHERE label IS NOT NULL AND NOT isnan(label) AND len(list_filter(feature_values, lambda v: isnan(v))) = 0
), features AS (
  SELECT DISTINCT c.dataset, feature_index, feature_name FROM feature_catalog c SEMI JOIN rows USING (dataset) WHERE kind <> 'numeric'
), entries AS (
  SELECT example_id, unnest(indices) AS feature, unnest(feature_values) AS value FROM rows
), cells AS (
  SELECT f.dataset, feature_index, coalesce(e.value, 0) + 0.0 AS value, r.label, count(*) AS o
  FROM features f JOIN rows r USING (dataset) LEFT JOIN entries e ON e.example_id = r.example_id AND e.feature = f.feature_index GROUP BY ALL
), by_value AS (SELECT dataset, feature_index, value, sum(o) AS n_value FROM cells GROUP BY ALL
), by_label AS (SELECT dataset, feature_index, label, sum(o) AS n_label FROM cells GROUP BY ALL
), expected AS (
  SELECT v.dataset, v.feature_index, v.value, l.label, n_value * n_label / sum(n_label) OVER (PARTITION BY v.dataset, v.feature_index, v.value) AS e
  FROM by_value v JOIN by_label l USING (dataset, feature_index)
)
SELECT f.dataset, CAST(f.feature_index AS INTEGER) AS feature, any_value(f.feature_name) AS feature_name, sum(power(coalesce(o, 0) - e, 2) / e) AS statistic,
       CAST((count(DISTINCT x.value) - 1) * (count(DISTINCT x.label) - 1) AS BIGINT) AS degrees_of_freedom
FROM expected x JOIN features f USING (dataset, feature_index) LEFT JOIN cells c USING (dataset, feature_index, value, label) GROUP BY f.dataset, f.feature_index
