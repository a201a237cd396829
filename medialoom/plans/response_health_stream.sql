-- Final hourly counts of the response stream per endpoint and status, each response counted once.
WITH s AS (
  WITH r AS (
    SELECT DISTINCT response_id, run_id, endpoint, scope, fetched_at, transport_error, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  ), d AS (
    SELECT *, (body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') AS is_object FROM r
  )
  SELECT response_id, fetched_at, endpoint,
    CASE
      WHEN transport_error = 'timeout' THEN 'timeout'
      WHEN transport_error IS NOT NULL OR NOT is_object THEN 'error'
      WHEN json_exists(body, '$.Error') THEN
        CASE
          WHEN json_type(body, '$.Error') = 'VARCHAR'
           AND json_extract_string(body, '$.Error') IN ('No results for your query', 'Resource not found') THEN 'empty'
          WHEN json_type(body, '$.Error') = 'VARCHAR' AND json_extract_string(body, '$.Error') = 'Not authorized' THEN 'unauthorized'
          ELSE 'error'
        END
      WHEN json_exists(body, '$.error') THEN 'error'
      ELSE 'ok'
    END AS status
  FROM d
)
SELECT date_trunc('hour', fetched_at) AS hour, endpoint, status, count(*) AS responses
FROM s GROUP BY ALL
