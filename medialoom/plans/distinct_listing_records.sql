-- Distinct popular listing records per run and scope, compared on their compact JSON text.
WITH ok AS (
  SELECT DISTINCT response_id, run_id, scope, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'popular' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
)
SELECT DISTINCT run_id, scope, json_extract_string(u.e, '$.deviationid') AS deviationid, CAST(u.e AS VARCHAR) AS record
FROM ok, unnest(json_extract(body, '$.results[*]')) AS u(e)
