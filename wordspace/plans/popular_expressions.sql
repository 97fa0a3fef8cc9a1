-- Most asked canonical requests per UTC day.
WITH req AS (SELECT DISTINCT query_id, session_id, client, expr, asked_at FROM word_queries),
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
forms AS (
  SELECT expr, array_to_string(list_sort(positive), ' + ')
         || coalesce(array_to_string(list_transform(list_sort(negative), lambda w: ' - ' || w), ''), '') AS expr_form
  FROM ok_parse
),
counts AS (
  SELECT CAST(timezone('UTC', r.asked_at) AS DATE) AS day, f.expr_form, count(*) AS n_queries
  FROM req r JOIN forms f ON r.expr = f.expr GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY n_queries DESC, expr_form))::INTEGER AS rank,
       expr_form, n_queries FROM counts
QUALIFY rank <= 20
