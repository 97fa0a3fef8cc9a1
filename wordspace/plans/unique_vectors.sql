-- Last export of every non-null word, copied as is.
SELECT word, vec_id, vector, exported_at FROM word_vectors WHERE word IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY word ORDER BY exported_at DESC, vec_id DESC) = 1
