-- Ok responses once each, with their archive day and key; bodies kept byte for byte.
WITH s AS (
  WITH r AS (
    SELECT DISTINCT response_id, run_id, endpoint, scope, seq, fetched_at, transport_error, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  ), d AS (
    SELECT *, (body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') AS is_object FROM r
  )
  SELECT response_id, endpoint, scope, seq, fetched_at, body,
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
), a AS (
  SELECT *, CASE WHEN endpoint = 'daily' THEN TRY_CAST(scope AS DATE) ELSE CAST(timezone('UTC', fetched_at) AS DATE) END AS archive_day
  FROM s WHERE status = 'ok'
)
SELECT response_id, endpoint, archive_day,
       concat_ws('/', endpoint, CAST(archive_day AS VARCHAR), scope,
                 CASE WHEN length(CAST(seq AS VARCHAR)) >= 5 THEN CAST(seq AS VARCHAR) ELSE lpad(CAST(seq AS VARCHAR), 5, '0') END) AS key,
       body
FROM a
