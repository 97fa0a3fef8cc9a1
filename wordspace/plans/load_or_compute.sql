-- Norms of the served vectors, found in the store on the second call.
WITH served AS (
  SELECT word, vector FROM word_vectors
  WHERE word IS NOT NULL AND vector IS NOT NULL AND len(vector) = 100
    AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY exported_at DESC, vec_id DESC) = 1
)
SELECT word, sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(vector::DOUBLE[], lambda x: x * x)),
                              lambda a, b: a + b)) AS norm,
       true AS reused
FROM served
