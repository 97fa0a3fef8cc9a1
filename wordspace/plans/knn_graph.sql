-- The k = min(V - 1, 90) nearest other served words of every served word by squared distance, ties by word.
WITH served AS (
  SELECT word, vector::DOUBLE[] AS v FROM word_vectors
  WHERE word IS NOT NULL AND vector IS NOT NULL AND len(vector) = 100
    AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY exported_at DESC, vec_id DESC) = 1
),
k AS (SELECT least(count(*) - 1, 90) AS k FROM served),
pairs AS (
  SELECT a.word AS src, b.word AS dst,
         list_sum(list_transform(list_zip(a.v, b.v), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS dist2
  FROM served a JOIN served b ON a.word <> b.word
),
ranked AS (
  SELECT src, (row_number() OVER (PARTITION BY src ORDER BY dist2, dst))::INTEGER AS rank, dst, dist2 FROM pairs
)
SELECT src, rank, dst, dist2 FROM ranked WHERE rank <= (SELECT k FROM k)
