-- Rows of each example in the keyed training sample and in the content-disjoint test set.
WITH s AS (
  SELECT DISTINCT dataset, size, label, list_transform(list_filter(range(len(indices)), lambda k: isnan(feature_values[k + 1]) OR feature_values[k + 1] <> 0), lambda k: struct_pack(i := indices[k + 1], v := feature_values[k + 1])) AS content FROM examples WHERE ('0x' || substr(md5('11:' || CAST(example_id AS VARCHAR)), 1, 8))::BIGINT < 0.6 * 4294967296
), c AS (
  SELECT example_id, dataset, label, size, indices, feature_values, list_transform(list_filter(range(len(indices)), lambda k: isnan(feature_values[k + 1]) OR feature_values[k + 1] <> 0), lambda k: struct_pack(i := indices[k + 1], v := feature_values[k + 1])) AS content FROM examples
), test AS (
  SELECT example_id, dataset, label, size, indices, feature_values FROM c
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.dataset = c.dataset AND s.size = c.size AND s.label IS NOT DISTINCT FROM c.label AND s.content = c.content)
)
SELECT example_id, split, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT example_id, 'train' AS split FROM examples WHERE ('0x' || substr(md5('11:' || CAST(example_id AS VARCHAR)), 1, 8))::BIGINT < 0.6 * 4294967296
  UNION ALL SELECT example_id, 'test' FROM test
) GROUP BY ALL
