-- Outcome of each distinct valid seed from its latest movie or series response; invalid seeds apart.
WITH seeds AS (
  SELECT DISTINCT seed_list, seed_value, CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END AS id
  FROM crawl_seeds WHERE seed_list IN ('movies', 'series')
), valid AS (
  SELECT DISTINCT seed_list, id FROM seeds WHERE id IS NOT NULL
), r AS (
  SELECT DISTINCT response_id, endpoint, TRY_CAST(scope AS BIGINT) AS id, fetched_at, transport_error, body
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses WHERE endpoint IN ('movie', 'series')
), latest AS (
  SELECT *, (body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') AS is_object FROM r
  QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY fetched_at DESC, response_id DESC) = 1
), st AS (
  SELECT endpoint, id,
    CASE
      WHEN transport_error = 'timeout' THEN 'timeout'
      WHEN transport_error IS NOT NULL OR NOT is_object THEN 'error'
      WHEN json_exists(body, '$.Error') THEN
        CASE
          WHEN json_type(body, '$.Error') = 'VARCHAR'
           AND json_extract_string(body, '$.Error') IN ('No results for your query', 'Resource not found') THEN 'empty'
          WHEN json_type(body, '$.Error') = 'VARCHAR' AND json_extract_string(body, '$.Error') = 'Not authorized' THEN 'unauthorized'
          ELSE 'error'
        END
      WHEN json_exists(body, '$.error') THEN 'error'
      ELSE 'ok'
    END AS status
  FROM latest
)
SELECT v.seed_list, coalesce(st.status, 'never') AS outcome, count(*) AS seeds
FROM valid v
LEFT JOIN st ON st.id = v.id AND st.endpoint = CASE v.seed_list WHEN 'movies' THEN 'movie' ELSE 'series' END
GROUP BY ALL
UNION ALL
SELECT seed_list, 'invalid_seed' AS outcome, count(DISTINCT seed_value) AS seeds
FROM seeds WHERE id IS NULL
GROUP BY ALL
