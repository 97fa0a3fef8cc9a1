-- Trainer tokens: per piece, the span from the first to the last a-z letter.
SELECT doc_id,
  coalesce(regexp_extract_all(lower(text), '[a-z](?:[^ \n]*[a-z])?'), []::VARCHAR[]) AS tokens
FROM documents
