-- Latest revision per page, kept when its markup has a non-white-space character.
WITH cur AS (
  SELECT * FROM wiki_revisions
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revision_ts DESC, revision_id DESC) = 1
)
SELECT page_id, revision_id, title, ns, redirect_title, markup FROM cur
WHERE markup IS NOT NULL AND regexp_matches(markup, '[^ \t\n\x0B\f\r]')
