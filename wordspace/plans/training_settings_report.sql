-- Vocabulary, tokens and answerable requests by word filter and minimum count.
WITH cur AS (
  SELECT * FROM wiki_revisions
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revision_ts DESC, revision_id DESC) = 1
),
art AS (
  SELECT page_id, title, markup FROM cur
  WHERE markup IS NOT NULL AND regexp_matches(markup, '[^ \t\n\x0B\f\r]')
),
art_text AS (
  SELECT page_id, title || chr(10) || replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(markup, '(?s)<!--.*?-->', '', 'g'), '(?is)<ref\b[^>]*/>', '', 'g'), '(?is)<ref\b[^>]*>.*?</ref\s*>', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\|(?:[^{|]|\{+[^{|]|\|+(?:[^{|}]|\{+[^{|]))*\|*\|\}', '', 'g'), '\{\|(?:[^{|]|\{+[^{|]|\|+(?:[^{|}]|\{+[^{|]))*\|*\|\}', '', 'g'), '(?i)\[\[\s*(?:file|image|category)\s*:(?:[^\[\]]|\[\[[^\[\]]*\]\])*\]\]', '', 'g'), '\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]', '\1', 'g'), '\[https?://[^\s\]]*\s+([^\]]*)\]', '\1', 'g'), 'https?://[^\s<>\[\]{}|"]+', '', 'g'), '</?[A-Za-z][^>]*>', '', 'g'), '''{2,}', '', 'g'), '(?m)^=+', '', 'g'), '(?m)=+(\r?)$', '\1', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&ndash;', chr(8211)), '&middot;', chr(183)), '&amp;', '&') AS text FROM art
),
req AS (SELECT DISTINCT query_id, expr FROM word_queries),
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
toks AS (
  SELECT 'edges' AS word_filter, unnest(regexp_extract_all(lower(text), '[a-z](?:[^ \n]*[a-z])?')) AS word FROM art_text
  UNION ALL
  SELECT 'letters', unnest(list_filter(
    regexp_extract_all(lower(text), '\p{L}(?:[^\t\n\x0B\f\r\x{85}\p{Z}]*\p{L})?'),
    lambda w: regexp_full_match(w, '\p{L}+(?:[''-]\p{L}+)*'))) FROM art_text
),
counts AS (SELECT word_filter, word, count(*) AS n FROM toks GROUP BY ALL),
settings AS (
  SELECT word_filter, min_count FROM (VALUES ('edges'), ('letters')) f(word_filter), (VALUES (5), (10), (30), (50), (100), (300), (1000)) m(min_count)
),
kept AS (
  SELECT word_filter, min_count, count(n) AS n_words, coalesce(sum(n), 0)::BIGINT AS n_tokens
  FROM settings s LEFT JOIN counts c USING (word_filter) WHERE n IS NULL OR n >= min_count GROUP BY ALL
),
rarest AS (
  SELECT f.word_filter, r.query_id, min(coalesce(c.n, 0)) AS n
  FROM req r JOIN terms t ON r.expr = t.expr CROSS JOIN (VALUES ('edges'), ('letters')) f(word_filter)
  LEFT JOIN counts c ON c.word = t.word AND c.word_filter = f.word_filter GROUP BY ALL
),
answerable AS (
  SELECT word_filter, min_count, count(*) FILTER (n >= min_count) AS n_requests, count(*) AS n_all
  FROM settings JOIN rarest USING (word_filter) GROUP BY ALL
)
SELECT word_filter, min_count, coalesce(n_words, 0) AS n_words, coalesce(n_tokens, 0) AS n_tokens,
  coalesce(n_requests, 0) AS n_requests, n_requests / n_all AS request_share
FROM settings LEFT JOIN kept USING (word_filter, min_count) LEFT JOIN answerable USING (word_filter, min_count)
