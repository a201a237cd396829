-- Seeded series whose latest ok document cannot be flattened, with the first reason that applies.
WITH seeds AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END AS id FROM crawl_seeds
  WHERE seed_list = 'series' AND CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END IS NOT NULL
), ok AS (
  SELECT DISTINCT response_id, TRY_CAST(scope AS BIGINT) AS id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'series' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')
), latest AS (
  SELECT id, json_extract(body, '$.data') AS d FROM ok WHERE id IN (SELECT id FROM seeds)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
), r AS (
  SELECT id,
    CASE
      WHEN coalesce(json_type(d, '$.aliases'), 'NULL') = 'NULL' THEN 'null_aliases'
      WHEN coalesce(json_type(d, '$.genre'), 'NULL') = 'NULL' THEN 'null_genre'
      WHEN coalesce(trim(json_extract_string(d, '$.firstAired')), '') <> ''
       AND TRY_CAST(trim(json_extract_string(d, '$.firstAired')) AS DATE) IS NULL THEN 'bad_firstAired'
      WHEN coalesce(trim(json_extract_string(d, '$.added')), '') <> ''
       AND TRY_CAST(trim(json_extract_string(d, '$.added')) AS TIMESTAMP) IS NULL THEN 'bad_added'
    END AS reason
  FROM latest
)
SELECT id, reason FROM r WHERE reason IS NOT NULL
