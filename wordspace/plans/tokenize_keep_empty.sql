-- Trainer tokens with the empty strings kept in place.
WITH low AS (SELECT doc_id, lower(text) AS t FROM documents)
SELECT doc_id,
  coalesce(list_transform(
    CASE WHEN t IS NULL THEN NULL
         WHEN regexp_full_match(t, '[ \n]*') THEN
           CASE WHEN contains(t, ' ') THEN []::VARCHAR[] ELSE [''] END
         ELSE string_split_regex(regexp_replace(t, '[ \n]+$', ''), '[ \n]')
    END,
    lambda p: regexp_replace(p, '^[^a-z]+|[^a-z]+$', '', 'g')), []::VARCHAR[]) AS tokens
FROM low
