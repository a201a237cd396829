-- Counters of the latest metadata element per run and artwork, for metadata scoped to a day,
-- stamped with the run's first fetch time.
WITH runs AS (
  SELECT run_id, date_trunc('millisecond', CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP)) AS run_time
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses GROUP BY run_id
), ok AS (
  SELECT DISTINCT response_id, run_id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'metadata' AND regexp_full_match(scope, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
), e AS (
  SELECT run_id, fetched_at, response_id, u.pos, json_extract_string(u.e, '$.deviationid') AS deviationid,
         json_extract(u.e, '$.stats') AS s
  FROM ok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
), w AS (
  SELECT run_id, deviationid, arg_max(s, (fetched_at, response_id, pos)) AS s
  FROM e WHERE deviationid IS NOT NULL AND s IS NOT NULL AND json_type(s) = 'OBJECT'
  GROUP BY run_id, deviationid
)
SELECT w.run_id, w.deviationid, r.run_time AS stats_time,
       TRY_CAST(json_extract(s, '$.views') AS BIGINT) AS views,
       TRY_CAST(json_extract(s, '$.views_today') AS BIGINT) AS views_today,
       TRY_CAST(json_extract(s, '$.favourites') AS BIGINT) AS favourites,
       TRY_CAST(json_extract(s, '$.comments') AS BIGINT) AS comments,
       TRY_CAST(json_extract(s, '$.downloads') AS BIGINT) AS downloads,
       TRY_CAST(json_extract(s, '$.downloads_today') AS BIGINT) AS downloads_today
FROM w JOIN runs r ON r.run_id = w.run_id
