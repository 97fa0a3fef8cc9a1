-- Query vector of every request whose words are all served.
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
missing AS (
  SELECT expr, word FROM terms WHERE word NOT IN (SELECT word FROM served)
  QUALIFY row_number() OVER (PARTITION BY expr ORDER BY sign DESC, pos) = 1
),
nterms AS (SELECT expr, count(*)::INTEGER AS n_terms, list(DISTINCT word) AS words FROM terms GROUP BY expr),
tv AS (
  SELECT t.expr, t.sign, s.vector FROM terms t JOIN served s USING (word)
  WHERE t.expr NOT IN (SELECT expr FROM missing)
),
elems AS (SELECT expr, sign, generate_subscripts(vector, 1) AS i, unnest(vector)::DOUBLE AS v FROM tv),
comp AS (
  SELECT expr, i, sum(CASE WHEN sign = 1 THEN v ELSE 0 END) - sum(CASE WHEN sign = -1 THEN v ELSE 0 END) AS q
  FROM elems GROUP BY expr, i
),
qv AS (SELECT expr, list(q ORDER BY i) AS qvec FROM comp GROUP BY expr),
estatus AS (
  SELECT e.expr,
    CASE WHEN e.expr IS NULL OR e.expr = '' THEN 'empty'
         WHEN o.expr IS NULL THEN 'malformed'
         WHEN m.word IS NOT NULL THEN 'oov'
         WHEN list_bool_and(list_transform(qv.qvec, lambda x: x = 0)) THEN 'zero_vector'
         ELSE 'ok' END AS status,
    CASE WHEN m.word IS NOT NULL THEN m.word || ' not in vocabulary' END AS message,
    CASE WHEN o.expr IS NOT NULL THEN nt.n_terms END AS n_terms,
    m.word AS missing_word, qv.qvec, nt.words
  FROM (SELECT DISTINCT expr FROM req) e
  LEFT JOIN ok_parse o ON o.expr = e.expr
  LEFT JOIN missing m ON m.expr = e.expr
  LEFT JOIN qv ON qv.expr = e.expr
  LEFT JOIN nterms nt ON nt.expr = e.expr
),
rstatus AS (
  SELECT r.query_id, r.session_id, r.client, r.asked_at, r.expr, s.status, s.message, s.n_terms, s.missing_word
  FROM req r JOIN estatus s ON r.expr IS NOT DISTINCT FROM s.expr
)
SELECT r.query_id, qv.qvec, nt.n_terms FROM req r JOIN qv ON r.expr = qv.expr JOIN nterms nt ON nt.expr = r.expr
