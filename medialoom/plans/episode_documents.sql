-- One document per series and run: the data elements of the counted episode pages as JSON text,
-- in ascending page order and in order within a page.
WITH runs AS (
  SELECT DISTINCT run_id, TRY_CAST(scope AS BIGINT) AS id FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'series' AND TRY_CAST(scope AS BIGINT) IS NOT NULL
), ok AS (
  SELECT DISTINCT response_id, run_id, TRY_CAST(scope AS BIGINT) AS id, page, seq, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'episodes' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')
    AND page IS NOT NULL
), latest AS (
  SELECT run_id, id, page, body FROM ok
  QUALIFY row_number() OVER (PARTITION BY run_id, id, page ORDER BY seq DESC, response_id DESC) = 1
), counted AS (
  SELECT run_id, id, page, u.k, CAST(u.e AS VARCHAR) AS e
  FROM latest, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS u(e, k)
  WHERE (run_id, id) IN (SELECT run_id, id FROM latest WHERE page = 1)
)
SELECT run_id, id, count(*) AS n_episodes, list(e ORDER BY page, k) AS episodes
FROM counted GROUP BY run_id, id
