-- Change of each word's nearest neighbours between the served and the retrained vectors.
WITH exports AS (
  SELECT 'old' AS export, * FROM word_vectors UNION ALL SELECT 'new' AS export, * FROM retrained_vectors
),
served AS (
  SELECT export, word, vector::DOUBLE[] AS v FROM exports
  WHERE word IS NOT NULL AND vector IS NOT NULL AND len(vector) = 100
    AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0
  QUALIFY row_number() OVER (PARTITION BY export, word ORDER BY exported_at DESC, vec_id DESC) = 1
),
compared AS (
  SELECT word, any_value(v) FILTER (export = 'old') AS old, any_value(v) FILTER (export = 'new') AS new
  FROM served WHERE list_bool_or(list_transform(v, lambda x: x <> 0)) GROUP BY word HAVING count(*) = 2
),
norms AS (
  SELECT *, sqrt(list_inner_product(old, old)) AS old_norm, sqrt(list_inner_product(new, new)) AS new_norm FROM compared
),
pairs AS (
  SELECT a.word, b.word AS other,
    round(list_inner_product(a.old, b.old) / (a.old_norm * b.old_norm), 6) AS old,
    round(list_inner_product(a.new, b.new) / (a.new_norm * b.new_norm), 6) AS new
  FROM norms a JOIN norms b ON a.word <> b.word
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY old DESC, other) AS old_rank,
    row_number() OVER (PARTITION BY word ORDER BY new DESC, other) AS new_rank
  FROM pairs QUALIFY old_rank <= 5 OR new_rank <= 5
),
found AS (
  SELECT word, sqrt(sum(old * old)) * sqrt(sum(new * new)) AS size, sum(old * new) AS shared,
    count(*) FILTER (old_rank <= 5 AND new_rank <= 5)::INTEGER AS n_kept,
    list(other ORDER BY old_rank) FILTER (new_rank > 5) AS lost, list(other ORDER BY new_rank) FILTER (old_rank > 5) AS gained
  FROM ranked GROUP BY word
),
rows AS (
  SELECT word, round(1 - shared / nullif(size, 0), 6) + 0.0 AS drift, coalesce(n_kept, 0) AS n_kept,
    coalesce(lost, []) AS lost, coalesce(gained, []) AS gained
  FROM compared LEFT JOIN found USING (word)
)
SELECT row_number() OVER (ORDER BY drift DESC NULLS LAST, word) AS rank, word, drift, n_kept, lost, gained FROM rows
