-- Accuracy of the topic model over five folds, each predicted by a model of the other four, at four smoothing values.
WITH votes AS (
  SELECT line_id, label, count(*) AS v FROM (SELECT DISTINCT * FROM line_labels WHERE label IS NOT NULL) GROUP BY ALL
), lab AS (
  SELECT line_id, label FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY v DESC, label) AS rn FROM votes) WHERE rn = 1
), docs AS (
  SELECT d.line_id AS id, d.text, lab.label,
         ('0x' || substr(md5('11:' || CAST(d.line_id AS VARCHAR)), 1, 8))::BIGINT % 5 AS fold
  FROM (SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id) d JOIN lab USING (line_id)
), toks AS (
  SELECT id, unnest(CASE WHEN length(d) > 0 AND length(rtrim(d, ' ')) = 0 THEN []::VARCHAR[] ELSE string_split(rtrim(d, ' '), ' ') END) AS token FROM (SELECT id, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS d FROM docs)
), ent AS (
  SELECT id, CAST((CASE WHEN token = '' THEN 0 ELSE list_reduce(flatten(list_transform(string_split(token, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END) % 1048576 AS INTEGER) AS feature, CAST(count(*) AS DOUBLE) AS value FROM toks GROUP BY ALL
), smooth AS (SELECT unnest([0.01, 0.1, 1.0, 10.0])::DOUBLE AS s
), folds AS (SELECT DISTINCT fold FROM docs
), cls AS (
  SELECT f.fold, d.label, count(*) AS n_c FROM folds f JOIN docs d ON d.fold <> f.fold GROUP BY ALL
), own AS (
  SELECT d.fold, d.label, e.feature, sum(e.value) AS v FROM ent e JOIN docs d USING (id) GROUP BY ALL
), sums AS (
  SELECT f.fold, o.label, o.feature, sum(o.v) AS v FROM folds f JOIN own o ON o.fold <> f.fold GROUP BY ALL
), consts AS (
  SELECT s, c.fold, c.label, ln((n_c + s) / (sum(n_c) OVER (PARTITION BY s, c.fold) + s * count(*) OVER (PARTITION BY s, c.fold))) AS prior,
         coalesce(t.v, 0) + 1048576.0 * s AS denominator
  FROM smooth CROSS JOIN cls c LEFT JOIN (SELECT fold, label, sum(v) AS v FROM sums GROUP BY ALL) t ON t.fold = c.fold AND t.label = c.label
), seen AS (
  SELECT s, e.id, m.label, sum(e.value * (ln(m.v + s) - ln(s))) AS v
  FROM ent e JOIN docs d USING (id) JOIN sums m ON m.fold = d.fold AND m.feature = e.feature CROSS JOIN smooth GROUP BY ALL
), scored AS (
  SELECT c.s, d.id, d.label AS truth, c.label AS cls, prior + coalesce(seen.v, 0) + coalesce(tot.n, 0) * (ln(c.s) - ln(denominator)) AS score
  FROM docs d JOIN consts c USING (fold) LEFT JOIN (SELECT id, sum(value) AS n FROM ent GROUP BY id) tot ON tot.id = d.id
  LEFT JOIN seen ON seen.id = d.id AND seen.s = c.s AND seen.label = c.label
), pred AS (
  SELECT s, truth = cls AS hit FROM (SELECT *, row_number() OVER (PARTITION BY s, id ORDER BY score DESC, cls) AS rn FROM scored) WHERE rn = 1
), result AS (
  SELECT s AS smoothing, (SELECT count(*) FROM docs) AS n, count(*) FILTER (WHERE hit) AS hits FROM smooth LEFT JOIN pred USING (s) GROUP BY s
)
SELECT smoothing, n, hits / nullif(n, 0) AS accuracy, n > 0 AND row_number() OVER (ORDER BY hits DESC, smoothing DESC) = 1 AS best FROM result
