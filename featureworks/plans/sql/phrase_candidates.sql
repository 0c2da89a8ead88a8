-- Neighbouring words that occur together at least five times and more often than chance.
WITH docs AS (
  SELECT line_id, any_value(text) AS text FROM corpus_lines WHERE text IS NOT NULL GROUP BY line_id
), lines AS (
  SELECT unnest(string_split_regex(text, '\r\n|\r|\n')) AS line FROM docs
), words AS (
  SELECT list_filter(string_split(line, ' '), lambda t: t <> '') AS w FROM lines
), counts AS (
  SELECT word, count(*) AS n FROM (SELECT unnest(w) AS word FROM words) GROUP BY word
), pairs AS (
  SELECT first, second, count(*) AS n FROM (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM words WHERE len(w) > 1) GROUP BY ALL HAVING count(*) >= 5
), lifted AS (
  SELECT first, second, CAST(p.n AS BIGINT) AS n, p.n * (SELECT sum(n) FROM counts) / (CAST(a.n AS DOUBLE) * b.n) AS lift
  FROM pairs p JOIN counts a ON a.word = first JOIN counts b ON b.word = second
)
SELECT * FROM lifted WHERE lift > 1
