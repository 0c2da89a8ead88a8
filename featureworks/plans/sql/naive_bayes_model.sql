-- Multinomial Naive Bayes over hashed term counts of labeled training lines (lambda = 1).
WITH votes AS (
  SELECT line_id, label, count(*) AS v FROM (SELECT DISTINCT * FROM line_labels WHERE label IS NOT NULL) GROUP BY ALL
), lab AS (
  SELECT line_id, label FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY v DESC, label) AS rn FROM votes) WHERE rn = 1
), docs AS (
  SELECT d.line_id AS id, d.text, lab.label,
         ('0x' || substr(md5('11:' || CAST(d.line_id AS VARCHAR)), 1, 8))::BIGINT < 0.6 * 4294967296 AS train
  FROM (SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id) d JOIN lab USING (line_id)
), toks AS (
  SELECT id, unnest(CASE WHEN length(d) > 0 AND length(rtrim(d, ' ')) = 0 THEN []::VARCHAR[] ELSE string_split(rtrim(d, ' '), ' ') END) AS token FROM (SELECT id, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS d FROM docs)
), ent AS (
  SELECT id, CAST((CASE WHEN token = '' THEN 0 ELSE list_reduce(flatten(list_transform(string_split(token, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END) % 1048576 AS INTEGER) AS feature, CAST(count(*) AS DOUBLE) AS value FROM toks GROUP BY ALL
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
)
SELECT m.label, m.feature AS bucket, m.count_sum, m.log_theta, c.log_prior, c.unseen AS log_theta_unseen
FROM model m JOIN consts c USING (label)
