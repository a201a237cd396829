-- Every id in the results of an ok daily response, listed under its day.
WITH ok AS (
  SELECT DISTINCT response_id, scope, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'daily' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
)
SELECT DISTINCT TRY_CAST(scope AS DATE) AS list_date, 'daily' AS source_list, json_extract_string(e, '$.deviationid') AS ids
FROM ok, unnest(json_extract(body, '$.results[*]')) AS u(e)
WHERE json_extract_string(e, '$.deviationid') IS NOT NULL
