-- Rows, revisions, pages, current articles and redirects among them.
WITH cur AS (
  SELECT * FROM wiki_revisions
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revision_ts DESC, revision_id DESC) = 1
), art AS (
  SELECT * FROM cur WHERE markup IS NOT NULL AND regexp_matches(markup, '[^ \t\n\x0B\f\r]')
)
SELECT (SELECT count(*) FROM wiki_revisions) AS n_rows,
       (SELECT count(DISTINCT revision_id) FROM wiki_revisions) AS n_revisions,
       (SELECT count(*) FROM cur) AS n_pages,
       (SELECT count(*) FROM art) AS n_articles,
       (SELECT count(*) FROM art WHERE redirect_title IS NOT NULL) AS n_redirects
