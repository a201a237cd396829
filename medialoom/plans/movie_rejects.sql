-- Seeded movies whose latest ok document cannot be flattened, with the first reason that applies.
WITH seeds AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END AS id FROM crawl_seeds
  WHERE seed_list = 'movies' AND CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END IS NOT NULL
), ok AS (
  SELECT DISTINCT response_id, TRY_CAST(scope AS BIGINT) AS id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'movie' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')
), latest AS (
  SELECT id, json_extract(body, '$.data') AS d FROM ok WHERE id IN (SELECT id FROM seeds)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
), f AS (
  SELECT id, d,
    list_min(list_transform(json_extract(d, '$.release_dates[*]'), lambda r: json_extract_string(r, '$.date'))) AS first_date
  FROM latest
), r AS (
  SELECT id,
    CASE
      WHEN coalesce(json_type(d, '$.artworks'), 'NULL') = 'NULL' OR coalesce(json_type(d, '$.translations'), 'NULL') = 'NULL'
        OR coalesce(json_type(d, '$.genres'), 'NULL') = 'NULL' OR coalesce(json_type(d, '$.remoteids'), 'NULL') = 'NULL'
        OR coalesce(json_type(d, '$.people'), 'NULL') = 'NULL' OR coalesce(json_type(d, '$.url'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN len(list_filter(json_extract(d, '$.translations[*]'), lambda t: json_extract(t, '$.is_primary')::VARCHAR = 'true')) > 1 THEN 'two_primary'
      WHEN len(list_filter(json_extract(d, '$.remoteids[*]'), lambda x: starts_with(json_extract_string(x, '$.id'), 'tt'))) > 1 THEN 'two_imdb'
      WHEN coalesce(json_array_length(d, '$.release_dates'), 0) = 0 THEN 'no_release_date'
      WHEN first_date IS NULL OR trim(first_date) = '' OR TRY_CAST(first_date AS TIMESTAMP) IS NULL THEN 'bad_release_date'
    END AS reason
  FROM f
)
SELECT id AS id_tvdb, reason FROM r WHERE reason IS NOT NULL
