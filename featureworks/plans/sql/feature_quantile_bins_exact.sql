-- Exact percentiles q = 1..99 of every feature (nearest rank, implicit zeros counted, NaN left out).
WITH e AS (
  SELECT DISTINCT example_id, dataset, size, indices, feature_values FROM examples
), v AS (
  SELECT dataset, f, coalesce(feature_values[list_position(indices, f)], 0.0) AS value
  FROM (SELECT dataset, indices, feature_values, unnest(range(size)) AS f FROM e)
), ranked AS (
  SELECT dataset, f, value,
         row_number() OVER (PARTITION BY dataset, f ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY dataset, f) AS m
  FROM v WHERE NOT isnan(value)
), qs AS (
  SELECT unnest(range(1, 100)) AS q
), empty AS (
  SELECT DISTINCT dataset, f FROM v
  EXCEPT
  SELECT DISTINCT dataset, f FROM ranked
)
SELECT dataset, CAST(f AS INTEGER) AS feature, CAST(q AS INTEGER) AS q, value
FROM ranked, qs WHERE rn = (q * m + 99) // 100
UNION ALL
SELECT dataset, CAST(f AS INTEGER) AS feature, CAST(q AS INTEGER) AS q, CAST(NULL AS DOUBLE) AS value
FROM empty, qs
