-- Buckets holding two or more distinct tokens, tokens in UTF-16 code-unit order.
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), doc_tokens AS (
  SELECT line_id, unnest(CASE WHEN length(d) > 0 AND length(rtrim(d, ' ')) = 0 THEN []::VARCHAR[]
                              ELSE string_split(rtrim(d, ' '), ' ') END) AS token
  FROM (SELECT line_id, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS d FROM docs)
), t AS (
  SELECT DISTINCT token FROM doc_tokens
), h AS (
  SELECT token, CAST((CASE WHEN token = '' THEN 0 ELSE list_reduce(flatten(list_transform(string_split(token, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END) % 1048576 AS INTEGER) AS bucket,
         flatten(list_transform(string_split(token, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)) AS units
  FROM t
)
SELECT bucket, CAST(count(*) AS BIGINT) AS n_tokens, list(token ORDER BY (CASE WHEN token = '' THEN [] ELSE units END)) AS tokens
FROM h GROUP BY bucket HAVING count(*) >= 2
