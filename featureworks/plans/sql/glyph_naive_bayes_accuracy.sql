-- Ten-class Naive Bayes on pixel intensities, keyed content-disjoint split.
WITH keep AS (
  SELECT *, ('0x' || substr(md5('11:' || CAST(example_id AS VARCHAR)), 1, 8))::BIGINT < 0.6 * 4294967296 AS sampled,
         list_transform(list_filter(range(len(indices)), lambda k: isnan(feature_values[k + 1]) OR feature_values[k + 1] <> 0), lambda k: struct_pack(i := indices[k + 1], v := feature_values[k + 1])) AS content
  FROM examples
), s AS (SELECT DISTINCT dataset, size, label, content FROM keep WHERE sampled
), tr AS (SELECT DISTINCT example_id, dataset, label, indices, feature_values, TRUE AS train FROM keep WHERE sampled
), te AS (
  SELECT DISTINCT example_id, dataset, label, indices, feature_values, FALSE AS train FROM keep c
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.dataset = c.dataset AND s.size = c.size AND s.label IS NOT DISTINCT FROM c.label AND s.content = c.content)
), docs AS (
  SELECT example_id AS id, label, train, indices, feature_values FROM (SELECT * FROM tr UNION ALL SELECT * FROM te)
  WHERE dataset = 'pixel_glyphs' AND label IS NOT NULL
    AND len(list_filter(feature_values, lambda v: isnan(v) OR v < 0)) = 0
), ent AS (
  SELECT id, unnest(indices) AS feature, unnest(feature_values) AS value FROM docs
), cls AS (
  SELECT label, count(*) AS n_c FROM docs WHERE train GROUP BY label
), sums AS (
  SELECT d.label, e.feature, sum(e.value) AS count_sum FROM ent e JOIN docs d USING (id) WHERE d.train GROUP BY ALL HAVING sum(e.value) > 0
), sc AS (
  SELECT cls.label, cls.n_c, coalesce((SELECT sum(count_sum) FROM sums s WHERE s.label = cls.label), 0) AS s_c FROM cls
), consts AS (
  SELECT label, ln((n_c + 1.0) / ((SELECT sum(n_c) FROM cls) + (SELECT count(*) FROM cls))) AS log_prior,
         ln(1.0 / (s_c + 400.0)) AS unseen, s_c FROM sc
), model AS (
  SELECT s.label, s.feature, s.count_sum, ln((s.count_sum + 1.0) / (c.s_c + 400.0)) AS log_theta FROM sums s JOIN consts c USING (label)
), test AS (SELECT id, label FROM docs WHERE NOT train
), tot AS (SELECT e.id, sum(e.value) AS total FROM ent e JOIN test USING (id) GROUP BY e.id
), seen AS (
  SELECT e.id, m.label, sum(e.value * (m.log_theta - c.unseen)) AS s FROM ent e JOIN test USING (id) JOIN model m USING (feature) JOIN consts c ON c.label = m.label GROUP BY ALL
), scored AS (
  SELECT t.id, t.label AS truth, c.label AS cls, c.log_prior + c.unseen * coalesce(tot.total, 0) + coalesce(seen.s, 0) AS score
  FROM test t CROSS JOIN consts c LEFT JOIN tot ON tot.id = t.id LEFT JOIN seen ON seen.id = t.id AND seen.label = c.label
), pred AS (
  SELECT id, truth, cls AS prediction FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, cls) AS rn FROM scored) WHERE rn = 1
)
SELECT (SELECT count(*) FROM docs WHERE train) AS n_train, (SELECT count(*) FROM docs WHERE NOT train) AS n_test,
       (SELECT avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) FROM pred) AS accuracy
