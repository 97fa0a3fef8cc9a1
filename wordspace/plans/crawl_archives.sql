-- Archives holding captures of example.org and its subdomains.
WITH h AS (
  SELECT capture_id, url, filename,
         regexp_replace(lower(regexp_extract(url, '://([^/:]*)', 1)), '\.$', '') AS host
  FROM crawl_index
)
SELECT filename, count(DISTINCT capture_id) AS n_captures, count(DISTINCT url) AS n_urls
FROM h
WHERE host <> '' AND NOT regexp_matches(host, '[\[\] ]')
  AND (host = 'example.org' OR suffix(host, '.example.org'))
GROUP BY filename
