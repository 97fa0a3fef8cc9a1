-- Per UTC day and client: requests, those logged over a minute and over an hour late, longest delay.
WITH req AS (SELECT DISTINCT query_id, client, asked_at, logged_at FROM word_queries),
d AS (
  SELECT CAST(timezone('UTC', asked_at) AS DATE) AS day, client,
         (epoch_us(logged_at) - epoch_us(asked_at))::DOUBLE / 1000000.0::DOUBLE AS delay
  FROM req
)
SELECT day, client, count(*) AS n_requests, count(*) FILTER (WHERE delay > 60) AS n_over_minute,
       count(*) FILTER (WHERE delay > 3600) AS n_over_hour, max(delay) AS max_delay_seconds
FROM d GROUP BY day, client
