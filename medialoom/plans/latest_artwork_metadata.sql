-- Latest metadata element per artwork over all ok metadata responses (last record wins).
WITH ok AS (
  SELECT DISTINCT response_id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'metadata' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
), e AS (
  SELECT response_id, fetched_at, u.pos, u.e, json_extract_string(u.e, '$.deviationid') AS deviationid
  FROM ok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
), w AS (
  SELECT deviationid, arg_max(e, (fetched_at, response_id, pos)) AS e,
         max(fetched_at) AS latest_at, count(*) AS n_records
  FROM e WHERE deviationid IS NOT NULL GROUP BY deviationid
)
SELECT deviationid, latest_at AS fetched_at,
       json_extract_string(e, '$.title') AS title,
       json_extract_string(e, '$.description') AS description,
       json_extract_string(e, '$.license') AS license,
       CASE WHEN json_type(e, '$.tags') = 'ARRAY'
            THEN list_transform(json_extract(e, '$.tags[*]'), lambda t: json_extract_string(t, '$.tag_name')) END AS tags,
       TRY_CAST(json_extract(e, '$.stats.views') AS BIGINT) AS views,
       TRY_CAST(json_extract(e, '$.stats.favourites') AS BIGINT) AS favourites,
       n_records
FROM w
