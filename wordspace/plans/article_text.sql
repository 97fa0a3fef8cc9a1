-- Plain text of every current article: title, line break, body without markup.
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
)
SELECT page_id, text FROM art_text
