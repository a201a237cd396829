-- Elements of each exact artwork type in the latest ok document of every movie.
WITH ok AS (
  SELECT DISTINCT response_id, TRY_CAST(scope AS BIGINT) AS id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'movie' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')
    AND TRY_CAST(scope AS BIGINT) IS NOT NULL
), latest AS (
  SELECT id, body FROM ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT id AS id_tvdb, json_extract_string(a, '$.artwork_type') AS artwork_type, count(*) AS n
FROM latest, unnest(json_extract(body, '$.data.artworks[*]')) AS u(a)
GROUP BY ALL
