-- Documents, tokens, distinct words and words kept at 30 occurrences, per origin and overall.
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
pages AS (
  SELECT DISTINCT capture_id, url, http_status, html FROM crawl_pages
  WHERE http_status = 200 AND html IS NOT NULL
),
lang AS (
  SELECT *, lower(regexp_extract(regexp_replace(regexp_extract(regexp_extract(html, '(?is)<html\b[^>]*>', 0),
              '(?i)[\s"''/]lang\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]*)', 1), '^["'']|["'']$', '', 'g'), '^[^-_]*', 0)) AS lang
  FROM pages
),
text AS (
  SELECT *, regexp_replace(regexp_replace(
    replace(replace(replace(replace(replace(replace(replace(replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(html,
        '(?is)<script\b[^>]*>.*?(?:</script\s*>|\z)', '', 'g'),
        '(?is)<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'),
        '(?s)<!--.*?-->', '', 'g'),
        '(?s)<[^>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)), '&middot;', chr(183)),
      '&copy;', chr(169)), '&amp;', '&'),
    '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS text
  FROM lang
),
site AS (SELECT *, regexp_replace(lower(regexp_extract(url, '://([^/:]*)', 1)), '\.$', '') AS host FROM text),
corpus AS (
  SELECT 'crawl' AS origin, capture_id AS doc_id, text FROM site
  WHERE host <> '' AND NOT regexp_matches(host, '[\[\] ]') AND (host = 'example.org' OR suffix(host, '.example.org'))
  AND lang = 'en'
  UNION ALL
  SELECT 'wiki' AS origin, page_id AS doc_id, text FROM art_text
),
toks AS (SELECT origin, unnest(regexp_extract_all(lower(text), '[a-z](?:[^ \n]*[a-z])?')) AS word FROM corpus),
counts AS (
  SELECT origin, word, count(*) AS n FROM toks GROUP BY origin, word
  UNION ALL
  SELECT 'all', word, count(*) FROM toks GROUP BY word
),
sizes AS (
  SELECT origin, sum(n) AS n_tokens, count(*) AS n_words,
         count(*) FILTER (WHERE n >= 30) AS n_kept_words, coalesce(sum(n) FILTER (WHERE n >= 30), 0) AS n_kept_tokens
  FROM counts GROUP BY origin
),
docs AS (
  SELECT origin, count(*) AS n_docs FROM corpus GROUP BY origin
  UNION ALL
  SELECT 'all', count(*) FROM corpus
),
names AS (SELECT unnest(['wiki', 'crawl', 'all']) AS origin)
SELECT n.origin, coalesce(d.n_docs, 0)::BIGINT AS n_docs, coalesce(s.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(s.n_words, 0)::BIGINT AS n_words, coalesce(s.n_kept_words, 0)::BIGINT AS n_kept_words,
       coalesce(s.n_kept_tokens, 0)::BIGINT AS n_kept_tokens
FROM names n LEFT JOIN docs d USING (origin) LEFT JOIN sizes s USING (origin)
