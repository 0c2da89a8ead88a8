-- Valid LIBSVM lines as typed sparse examples (0-based indices).
WITH k AS (
  SELECT record_id, dataset, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM libsvm_lines
), p AS (
  SELECT k.*, c.num_features, c.num_classes, c.task, regexp_split_to_array(t, ' +') AS toks
  FROM k LEFT JOIN datasets c USING (dataset) WHERE t <> '' AND NOT starts_with(t, '#')
), q AS (
  SELECT *, toks[1] AS lt, toks[2:] AS ents FROM p
), r AS (
  SELECT *, TRY_CAST(lt AS DOUBLE) AS label,
         list_transform(ents, lambda e: TRY_CAST(split_part(e, ':', 1) AS BIGINT)) AS idx,
         list_transform(ents, lambda e: TRY_CAST(split_part(e, ':', 2) AS DOUBLE)) AS val
  FROM q
), ok AS (
  SELECT *,
    num_features IS NOT NULL
    AND regexp_full_match(lt, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND isfinite(label)
    AND len(list_filter(ents, lambda e: NOT regexp_full_match(e, '[0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))) = 0
    AND len(list_filter(idx, lambda i: i < 1)) = 0
    AND list_sort(list_distinct(idx)) = idx
    AND len(list_filter(val, lambda v: v IS NULL OR NOT isfinite(v))) = 0
    AND (task NOT IN ('binary', 'multiclass') OR (label >= 0 AND label <= num_classes - 1 AND label = floor(label))) AS pre_ok,
    len(list_filter(idx, lambda i: i IS NULL OR i > num_features)) = 0 AS width_ok
  FROM r
)
SELECT record_id, dataset, label + 0.0 AS label, num_features AS size,
       list_transform(idx, lambda i: CAST(i - 1 AS INTEGER)) AS indices, val AS feature_values
FROM ok WHERE pre_ok AND width_ok
