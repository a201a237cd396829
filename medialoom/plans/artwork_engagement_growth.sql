-- First and last observed counters per artwork over every metadata sample, and the views gained.
WITH ok AS (
  SELECT DISTINCT response_id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'metadata' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
), s AS (
  SELECT json_extract_string(u.e, '$.deviationid') AS deviationid, fetched_at, response_id, u.pos,
         TRY_CAST(json_extract(u.e, '$.stats.views') AS BIGINT) AS views,
         TRY_CAST(json_extract(u.e, '$.stats.favourites') AS BIGINT) AS favourites
  FROM ok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
  WHERE json_type(u.e, '$.stats') = 'OBJECT' AND json_extract_string(u.e, '$.deviationid') IS NOT NULL
), g AS (
  SELECT deviationid, count(*) AS n_samples, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
         arg_min_null(views, (fetched_at, response_id, pos)) AS first_views,
         arg_max_null(views, (fetched_at, response_id, pos)) AS last_views,
         arg_min_null(favourites, (fetched_at, response_id, pos)) AS first_favourites,
         arg_max_null(favourites, (fetched_at, response_id, pos)) AS last_favourites
  FROM s GROUP BY deviationid
)
SELECT deviationid, n_samples, first_seen, last_seen, first_views, last_views,
       last_views - first_views AS views_gain, first_favourites, last_favourites
FROM g
