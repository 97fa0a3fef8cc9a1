-- Five nearest neighbours of every served word with a non-zero vector.
WITH served AS (
  SELECT word, vec_id, vector, exported_at FROM word_vectors
  WHERE word IS NOT NULL AND vector IS NOT NULL AND len(vector) = 100
    AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY exported_at DESC, vec_id DESC) = 1
),
cand AS (
  SELECT word, vector::DOUBLE[] AS v, sqrt(list_inner_product(vector::DOUBLE[], vector::DOUBLE[])) AS vn
  FROM served WHERE list_bool_or(list_transform(vector, lambda x: x <> 0))
),
scores AS (
  SELECT q.word AS query_word, c.word, round(list_inner_product(q.v, c.v) / (q.vn * c.vn), 6) AS similarity
  FROM cand q CROSS JOIN cand c WHERE q.word <> c.word
)
SELECT query_word, (row_number() OVER (PARTITION BY query_word ORDER BY similarity DESC, word))::INTEGER AS rank,
       word, similarity FROM scores
QUALIFY rank <= 5
