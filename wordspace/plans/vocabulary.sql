-- Tokens of all documents seen at least 30 times.
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(text), '[a-z](?:[^ \n]*[a-z])?')) AS word FROM documents
)
SELECT word, count(*) AS n FROM toks GROUP BY word HAVING count(*) >= 30
