-- The five articles closest to every article by the mean vector of their words.
WITH cur AS (
  SELECT * FROM wiki_revisions
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revision_ts DESC, revision_id DESC) = 1
),
art AS (
  SELECT page_id, title, markup FROM cur
  WHERE redirect_title IS NULL AND markup IS NOT NULL AND regexp_matches(markup, '[^ \t\n\x0B\f\r]')
),
art_text AS (
  SELECT page_id, title || chr(10) || replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(markup, '(?s)<!--.*?-->', '', 'g'), '(?is)<ref\b[^>]*/>', '', 'g'), '(?is)<ref\b[^>]*>.*?</ref\s*>', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\{(?:[^{}]|(?:\{(?:\}\{)*\}?|\}(?:\{\})*\{?)[^{}])*(?:\}?(?:\{\})*\{)?\}\}', '', 'g'), '\{\|(?:[^{|]|\{+[^{|]|\|+(?:[^{|}]|\{+[^{|]))*\|*\|\}', '', 'g'), '\{\|(?:[^{|]|\{+[^{|]|\|+(?:[^{|}]|\{+[^{|]))*\|*\|\}', '', 'g'), '(?i)\[\[\s*(?:file|image|category)\s*:(?:[^\[\]]|\[\[[^\[\]]*\]\])*\]\]', '', 'g'), '\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]', '\1', 'g'), '\[https?://[^\s\]]*\s+([^\]]*)\]', '\1', 'g'), 'https?://[^\s<>\[\]{}|"]+', '', 'g'), '</?[A-Za-z][^>]*>', '', 'g'), '''{2,}', '', 'g'), '(?m)^=+', '', 'g'), '(?m)=+(\r?)$', '\1', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&ndash;', chr(8211)), '&middot;', chr(183)), '&amp;', '&') AS text FROM art
),
served AS (
  SELECT word, vector FROM word_vectors
  WHERE word IS NOT NULL AND vector IS NOT NULL AND len(vector) = 100
    AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY exported_at DESC, vec_id DESC) = 1
),
toks AS (SELECT page_id, unnest(regexp_extract_all(lower(text), '[a-z](?:[^ \n]*[a-z])?')) AS word FROM art_text),
counts AS (SELECT page_id, word, count(*) AS n FROM toks GROUP BY ALL),
elements AS (
  SELECT page_id, n, generate_subscripts(vector, 1) AS i, unnest(vector)::DOUBLE AS x FROM counts JOIN served USING (word)
),
means AS (SELECT page_id, i, sum(n * x) / sum(n) AS x FROM elements GROUP BY ALL),
vectors AS (
  SELECT page_id, list(x ORDER BY i) AS v, sqrt(sum(x * x)) AS norm FROM means GROUP BY page_id HAVING bool_or(x <> 0)
),
scores AS (
  SELECT a.page_id, b.page_id AS related_page_id, round(list_inner_product(a.v, b.v) / (a.norm * b.norm), 6) AS similarity
  FROM vectors a JOIN vectors b ON a.page_id <> b.page_id
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, related_page_id))::INTEGER AS rank FROM scores QUALIFY rank <= 5
)
SELECT r.page_id, rank, related_page_id, title AS related_title, similarity FROM ranked r JOIN art a ON a.page_id = related_page_id
