-- Days of the daily crawl span without an ok daily listing, with the number of attempts made.
WITH d AS (
  SELECT DISTINCT response_id, TRY_CAST(scope AS DATE) AS day, transport_error, body
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'daily'
), s AS (
  SELECT *, (transport_error IS NULL AND body IS NOT NULL AND json_type(body) = 'OBJECT'
             AND NOT json_exists(body, '$.Error')) AS ok
  FROM d WHERE day IS NOT NULL
), span AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s
)
SELECT span.day, count(s.response_id) AS attempts
FROM span LEFT JOIN s ON s.day = span.day
GROUP BY span.day
HAVING NOT coalesce(bool_or(s.ok), false)
