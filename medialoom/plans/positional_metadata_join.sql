-- The older sort-and-zip join: listed and metadata ids of each day, each sorted and numbered,
-- paired by number and kept where the ids agree.
WITH ok AS (
  SELECT DISTINCT response_id, endpoint, scope, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint IN ('daily', 'metadata') AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
), listed AS (
  SELECT DISTINCT scope, json_extract_string(u.e, '$.deviationid') AS id
  FROM ok, unnest(json_extract(body, '$.results[*]')) AS u(e) WHERE endpoint = 'daily'
), meta AS (
  SELECT DISTINCT scope, json_extract_string(u.e, '$.deviationid') AS id
  FROM ok, unnest(json_extract(body, '$.metadata[*]')) AS u(e) WHERE endpoint = 'metadata'
), ln AS (
  SELECT scope, id, row_number() OVER (PARTITION BY scope ORDER BY id) AS position FROM listed WHERE id IS NOT NULL
), mn AS (
  SELECT scope, id, row_number() OVER (PARTITION BY scope ORDER BY id) AS position FROM meta
  WHERE id IS NOT NULL AND scope IN (SELECT scope FROM listed)
)
SELECT ln.scope, ln.position, ln.id AS deviationid
FROM ln JOIN mn ON mn.scope = ln.scope AND mn.position = ln.position AND mn.id = ln.id
