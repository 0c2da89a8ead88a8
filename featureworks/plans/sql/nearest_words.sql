-- The 40 embeddings nearest the smallest usable vec_id by cosine similarity.
WITH u AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(x AS DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0 AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), q AS (
  SELECT vec_id AS qid, v AS qv FROM u ORDER BY vec_id LIMIT 1
), s AS (
  SELECT vec_id, list_dot_product(v, qv) / (sqrt(list_dot_product(v, v)) * sqrt(list_dot_product(qv, qv))) AS similarity
  FROM u CROSS JOIN q WHERE vec_id <> qid
)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, vec_id) AS INTEGER) AS rank, vec_id, similarity
FROM s ORDER BY similarity DESC, vec_id LIMIT 40
