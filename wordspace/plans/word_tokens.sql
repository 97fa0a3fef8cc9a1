-- Letter-only tokens split at Unicode white space.
SELECT doc_id,
  coalesce(list_filter(
    regexp_extract_all(lower(text), '\p{L}(?:[^\t\n\x0B\f\r\x{85}\p{Z}]*\p{L})?'),
    lambda w: regexp_full_match(w, '\p{L}+(?:[''-]\p{L}+)*')), []::VARCHAR[]) AS tokens
FROM documents
