-- Pieces of every document split at single spaces and line feeds.
SELECT doc_id,
  CASE WHEN text IS NULL THEN NULL
       WHEN regexp_full_match(text, '[ \n]*') THEN
         CASE WHEN contains(text, ' ') THEN []::VARCHAR[] ELSE [''] END
       ELSE string_split_regex(regexp_replace(text, '[ \n]+$', ''), '[ \n]')
  END AS pieces
FROM documents
