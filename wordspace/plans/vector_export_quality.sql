-- Exported vector rows per UTC day: valid rows and the first failing check of the others.
WITH marked AS (
  SELECT CAST(timezone('UTC', exported_at) AS DATE) AS day,
    CASE WHEN word IS NULL THEN 'null_word'
         WHEN vector IS NULL THEN 'null_vector'
         WHEN len(vector) <> 100 THEN 'wrong_length'
         WHEN len(list_filter(vector, lambda x: x IS NULL)) > 0 THEN 'null_element'
         WHEN len(list_filter(vector, lambda x: isnan(x))) > 0 THEN 'nan_element'
    END AS reason
  FROM word_vectors
)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
  count(*) FILTER (WHERE reason = 'null_word') AS n_null_word, count(*) FILTER (WHERE reason = 'null_vector') AS n_null_vector,
  count(*) FILTER (WHERE reason = 'wrong_length') AS n_wrong_length, count(*) FILTER (WHERE reason = 'null_element') AS n_null_element,
  count(*) FILTER (WHERE reason = 'nan_element') AS n_nan_element
FROM marked GROUP BY day
