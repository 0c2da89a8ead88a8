-- Document language from hashed TF-IDF (IDF on training documents) and Naive Bayes; split by text hash.
WITH docs AS (
  SELECT doc_id AS id, lang AS label, text, ('0x' || substr(md5('11:' || text), 1, 8))::BIGINT < 0.6 * 4294967296 AS train
  FROM documents WHERE text IS NOT NULL AND lang IS NOT NULL
), toks AS (
  SELECT id, unnest(CASE WHEN length(d) > 0 AND length(rtrim(d, ' ')) = 0 THEN []::VARCHAR[] ELSE string_split(rtrim(d, ' '), ' ') END) AS token FROM (SELECT id, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS d FROM docs)
), tf AS (
  SELECT id, CAST((CASE WHEN token = '' THEN 0 ELSE list_reduce(flatten(list_transform(string_split(token, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END) % 1048576 AS INTEGER) AS feature, CAST(count(*) AS DOUBLE) AS tf FROM toks GROUP BY ALL
), idf AS (
  SELECT feature, ln(((SELECT count(*) FROM docs WHERE train) + 1.0) / (count(*) + 1.0)) AS idf FROM tf JOIN docs USING (id) WHERE train GROUP BY feature
), ent AS (
  SELECT id, feature, tf * coalesce(idf.idf, ln((SELECT count(*) FROM docs WHERE train) + 1.0)) AS value FROM tf LEFT JOIN idf USING (feature)
), cls AS (
  SELECT label, count(*) AS n_c FROM docs WHERE train GROUP BY label
), sums AS (
  SELECT d.label, e.feature, sum(e.value) AS count_sum FROM ent e JOIN docs d USING (id) WHERE d.train GROUP BY ALL HAVING sum(e.value) > 0
), sc AS (
  SELECT cls.label, cls.n_c, coalesce((SELECT sum(count_sum) FROM sums s WHERE s.label = cls.label), 0) AS s_c FROM cls
), consts AS (
  SELECT label, ln((n_c + 1.0) / ((SELECT sum(n_c) FROM cls) + (SELECT count(*) FROM cls))) AS log_prior,
         ln(1.0 / (s_c + 1048576.0)) AS unseen, s_c FROM sc
), model AS (
  SELECT s.label, s.feature, s.count_sum, ln((s.count_sum + 1.0) / (c.s_c + 1048576.0)) AS log_theta FROM sums s JOIN consts c USING (label)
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
