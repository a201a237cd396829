-- Episodes fetched per series and run: data sizes of the latest ok response of each page,
-- nothing when page 1 never succeeded.
WITH runs AS (
  SELECT DISTINCT run_id, TRY_CAST(scope AS BIGINT) AS id FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'series' AND TRY_CAST(scope AS BIGINT) IS NOT NULL
), ok AS (
  SELECT DISTINCT response_id, run_id, TRY_CAST(scope AS BIGINT) AS id, page, seq, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'episodes' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')
    AND page IS NOT NULL
), latest AS (
  SELECT run_id, id, page, coalesce(json_array_length(body, '$.data'), 0) AS n FROM ok
  QUALIFY row_number() OVER (PARTITION BY run_id, id, page ORDER BY seq DESC, response_id DESC) = 1
), counted AS (
  SELECT run_id, id, sum(n) AS n FROM latest
  WHERE (run_id, id) IN (SELECT run_id, id FROM latest WHERE page = 1)
  GROUP BY run_id, id
)
SELECT r.run_id, r.id, CAST(coalesce(c.n, 0) AS BIGINT) AS num_episodes
FROM runs r LEFT JOIN counted c ON c.run_id = r.run_id AND c.id = r.id
