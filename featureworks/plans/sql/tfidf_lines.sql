-- Hashed term counts of every line, weighted by an idf fitted over all lines.
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), arr AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS a FROM docs
), lines AS (
  SELECT line_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS line_index, unnest(a) AS line FROM arr
), line_tokens AS (
  SELECT line_id, line_index, unnest(CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []::VARCHAR[]
                                          ELSE string_split(rtrim(line, ' '), ' ') END) AS token
  FROM lines
), tf AS (
  SELECT line_id, line_index, CAST((CASE WHEN token = '' THEN 0 ELSE list_reduce(flatten(list_transform(string_split(token, ''), lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END) % 1048576 AS INTEGER) AS bucket, CAST(count(*) AS DOUBLE) AS tf FROM line_tokens GROUP BY ALL
), idf AS (
  SELECT bucket, ln(((SELECT count(*) FROM lines) + 1.0) / (count(*) + 1.0)) AS idf FROM tf GROUP BY bucket
)
SELECT line_id, line_index, bucket, tf, tf * idf AS tfidf FROM tf JOIN idf USING (bucket)
