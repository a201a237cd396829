-- Five image counts per series and run from the run's latest ok images response, 0 when absent.
WITH runs AS (
  SELECT DISTINCT run_id, TRY_CAST(scope AS BIGINT) AS id FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'series' AND TRY_CAST(scope AS BIGINT) IS NOT NULL
), ok AS (
  SELECT DISTINCT response_id, run_id, TRY_CAST(scope AS BIGINT) AS id, seq, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'images' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')
), latest AS (
  SELECT run_id, id, json_extract(body, '$.data') AS m FROM ok
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY seq DESC, response_id DESC) = 1
)
SELECT r.run_id, r.id,
       coalesce(TRY_CAST(json_extract(l.m, '$.fanart') AS BIGINT), 0) AS img_fanart,
       coalesce(TRY_CAST(json_extract(l.m, '$.poster') AS BIGINT), 0) AS img_poster,
       coalesce(TRY_CAST(json_extract(l.m, '$.season') AS BIGINT), 0) AS img_season,
       coalesce(TRY_CAST(json_extract(l.m, '$.seasonwide') AS BIGINT), 0) AS img_seasonwide,
       coalesce(TRY_CAST(json_extract(l.m, '$.series') AS BIGINT), 0) AS img_series
FROM runs r LEFT JOIN latest l ON l.run_id = r.run_id AND l.id = r.id
