-- Distinct artworks and featured days per author in the ok daily listings, with the latest username.
WITH ok AS (
  SELECT DISTINCT response_id, scope, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'daily' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
), e AS (
  SELECT scope, fetched_at, response_id, u.pos,
         json_extract_string(u.e, '$.author.userid') AS author_userid,
         json_extract_string(u.e, '$.author.username') AS username,
         json_extract_string(u.e, '$.deviationid') AS deviationid
  FROM ok, unnest(json_extract(body, '$.results[*]')) WITH ORDINALITY AS u(e, pos)
)
SELECT author_userid, arg_max_null(username, (fetched_at, response_id, pos)) AS username,
       count(DISTINCT deviationid) AS artworks, count(DISTINCT scope) AS featured_days
FROM e WHERE author_userid IS NOT NULL
GROUP BY author_userid
