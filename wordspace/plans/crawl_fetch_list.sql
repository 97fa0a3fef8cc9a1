-- Newest good capture of each page of example.org that was never fetched.
WITH p AS (
  SELECT DISTINCT *, regexp_replace(lower(regexp_extract(url, '://([^/:]*)', 1)), '\.$', '') AS host,
    CASE WHEN regexp_full_match(capture_ts, '[0-9]{12}[0-5][0-9]') THEN try_strptime(capture_ts, '%Y%m%d%H%M%S') END AS capture_time
  FROM crawl_index
),
good AS (
  SELECT *, row_number() OVER (PARTITION BY urlkey ORDER BY capture_time DESC, capture_id DESC) AS age
  FROM p
  WHERE NOT regexp_matches(host, '[\[\] ]') AND (host = 'example.org' OR suffix(host, '.example.org'))
    AND capture_time IS NOT NULL AND mime IN ('text/html', 'application/xhtml+xml')
    AND regexp_full_match(status, '[0-9]+') AND TRY_CAST(status AS INTEGER) = 200
    AND (languages IS NULL OR list_contains(string_split(languages, ','), 'eng'))
)
SELECT urlkey, capture_id, url, filename, "offset" AS first_byte, "offset" + length - 1 AS last_byte
FROM good
WHERE age = 1 AND urlkey NOT IN (SELECT urlkey FROM crawl_index WHERE capture_id IN (SELECT capture_id FROM crawl_pages))
