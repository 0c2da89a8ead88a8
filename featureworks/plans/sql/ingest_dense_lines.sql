-- Valid labeled dense lines as (label, features).
WITH k AS (
  SELECT record_id, dataset, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM dense_lines
), p AS (
  SELECT k.*, c.num_features, string_split(t, ',') AS parts FROM k LEFT JOIN datasets c USING (dataset) WHERE t <> ''
), q AS (
  SELECT *, trim(parts[1], ' ') AS lt, CASE WHEN len(parts) >= 2 THEN string_split(parts[2], ' ') END AS ft FROM p
), r AS (
  SELECT *, TRY_CAST(lt AS DOUBLE) AS label, list_transform(ft, lambda f: TRY_CAST(f AS DOUBLE)) AS features FROM q
), ok AS (
  SELECT * FROM r
  WHERE num_features IS NOT NULL AND ft IS NOT NULL
    AND regexp_full_match(lt, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND isfinite(label)
    AND len(list_filter(ft, lambda f: NOT regexp_full_match(f, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))) = 0
    AND len(list_filter(features, lambda v: v IS NULL OR NOT isfinite(v))) = 0
    AND len(ft) = num_features
)
SELECT record_id, dataset, label + 0.0 AS label, features FROM ok
