-- Examples per dataset and label, with their share of the dataset.
WITH e AS (SELECT DISTINCT example_id, dataset, label, size, indices, feature_values FROM examples)
SELECT dataset, label, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share FROM e GROUP BY dataset, label
