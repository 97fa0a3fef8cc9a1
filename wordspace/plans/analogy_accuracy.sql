-- Analogy accuracy per probe category.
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
probes AS (
  SELECT probe_id, category, lower(trim(a)) AS a, lower(trim(b)) AS b, lower(trim(c)) AS c,
         lower(trim(expected)) AS expected FROM analogy_probes
),
pv AS (
  SELECT p.*, CASE WHEN sa.vector IS NOT NULL AND sb.vector IS NOT NULL AND sc.vector IS NOT NULL THEN list_transform(list_zip(list_transform(list_zip(sa.vector::DOUBLE[], sb.vector::DOUBLE[]), lambda z: z[1] - z[2]),
                                      sc.vector::DOUBLE[]), lambda z: z[1] + z[2]) END AS q
  FROM probes p
  LEFT JOIN served sa ON sa.word = p.a LEFT JOIN served sb ON sb.word = p.b LEFT JOIN served sc ON sc.word = p.c
),
okp AS (SELECT * FROM pv WHERE q IS NOT NULL AND list_bool_or(list_transform(q, lambda x: x <> 0))),
pscores AS (
  SELECT p.probe_id, c.word, round(list_inner_product(p.q, c.v) / (sqrt(list_inner_product(p.q, p.q)) * c.vn), 6) AS similarity,
         p.a, p.b, p.c
  FROM okp p CROSS JOIN cand c
),
best AS (
  SELECT probe_id, word AS answer, similarity FROM pscores WHERE word NOT IN (a, b, c)
  QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY similarity DESC, word) = 1
),
evaluated AS (
  SELECT p.probe_id, p.category,
  CASE WHEN p.q IS NULL THEN 'oov' WHEN NOT list_bool_or(list_transform(p.q, lambda x: x <> 0)) THEN 'zero_vector' ELSE 'ok' END AS status,
  b.answer, b.similarity, CASE WHEN b.answer IS NOT NULL THEN b.answer = p.expected END AS correct
FROM pv p LEFT JOIN best b ON b.probe_id = p.probe_id
)
SELECT category, count(*) AS n_probes, count(*) FILTER (WHERE status = 'ok') AS n_answered, count(*) FILTER (WHERE correct) AS n_correct,
       CASE WHEN count(*) FILTER (WHERE status = 'ok') > 0 THEN count(*) FILTER (WHERE correct)::DOUBLE / count(*) FILTER (WHERE status = 'ok') END AS accuracy
FROM evaluated GROUP BY category
