-- Five nearest served words of every word asked alone.
WITH served AS (
  SELECT word, vec_id, vector, exported_at FROM word_vectors
  WHERE word IS NOT NULL AND vector IS NOT NULL AND len(vector) = 100
    AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY exported_at DESC, vec_id DESC) = 1
),
req AS (SELECT DISTINCT query_id, session_id, client, expr, asked_at FROM word_queries),
parsed AS (
  SELECT expr,
    list_transform(string_split(expr, '+'), lambda p: lower(regexp_extract(p, '[\p{L}\p{N}_'']+'))) AS pw,
    list_transform(string_split(expr, '-'), lambda p: lower(regexp_extract(p, '[\p{L}\p{N}_'']+'))) AS nw
  FROM (SELECT DISTINCT expr FROM req WHERE expr IS NOT NULL AND expr <> '')
),
ok_parse AS (
  SELECT expr, pw AS positive, nw[2:] AS negative FROM parsed
  WHERE NOT list_contains(pw, '') AND NOT list_contains(nw, '')
),
terms AS (
  SELECT expr, 1 AS sign, generate_subscripts(positive, 1) - 1 AS pos, unnest(positive) AS word FROM ok_parse
  UNION ALL
  SELECT expr, -1 AS sign, generate_subscripts(negative, 1) - 1 AS pos, unnest(negative) AS word FROM ok_parse
),
cand AS (
  SELECT word, vector::DOUBLE[] AS v, sqrt(list_inner_product(vector::DOUBLE[], vector::DOUBLE[])) AS vn
  FROM served WHERE list_bool_or(list_transform(vector, lambda x: x <> 0))
),
single AS (SELECT DISTINCT positive[1] AS word FROM ok_parse WHERE len(positive) + len(negative) = 1),
q AS (SELECT c.word, c.v, c.vn FROM cand c JOIN single USING (word)),
scores AS (
  SELECT q.word AS query_word, c.word, round(list_inner_product(q.v, c.v) / (q.vn * c.vn), 6) AS similarity
  FROM q CROSS JOIN cand c WHERE q.word <> c.word
)
SELECT query_word, (row_number() OVER (PARTITION BY query_word ORDER BY similarity DESC, word))::INTEGER AS rank,
       word, similarity FROM scores
QUALIFY rank <= 5
