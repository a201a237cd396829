-- Flat movies of the seeds' latest ok documents, rejects left out.
WITH seeds AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END AS id FROM crawl_seeds
  WHERE seed_list = 'movies' AND CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END IS NOT NULL
), ok AS (
  SELECT DISTINCT response_id, run_id, TRY_CAST(scope AS BIGINT) AS id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'movie' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')
), latest AS (
  SELECT id, run_id, json_extract(body, '$.data') AS d FROM ok WHERE id IN (SELECT id FROM seeds)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
), f AS (
  SELECT id, run_id, d,
    list_min(list_transform(json_extract(d, '$.release_dates[*]'), lambda r: json_extract_string(r, '$.date'))) AS first_date
  FROM latest
), r AS (
  SELECT id, run_id, d, first_date,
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
), runs AS (
  SELECT run_id, min(fetched_at) AS scrapedate FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses GROUP BY run_id
), p AS (
  SELECT r.*, ru.scrapedate,
         list_filter(json_extract(d, '$.translations[*]'), lambda t: json_extract(t, '$.is_primary')::VARCHAR = 'true') AS prim,
         list_filter(list_transform(json_extract(d, '$.remoteids[*]'), lambda x: json_extract_string(x, '$.id')),
                     lambda i: starts_with(i, 'tt')) AS imdb,
         list_transform(json_extract(d, '$.artworks[*]'), lambda a: json_extract_string(a, '$.artwork_type')) AS types
  FROM r JOIN runs ru ON ru.run_id = r.run_id
  WHERE r.reason IS NULL
)
SELECT id AS id_tvdb,
       TRY_CAST(json_extract(d, '$.runtime') AS BIGINT) AS runtime,
       CASE WHEN len(prim) = 1 THEN json_extract_string(prim[1], '$.name') END AS title,
       TRY_CAST(first_date AS TIMESTAMP) AS release_date,
       CASE WHEN len(prim) = 1 THEN json_extract_string(prim[1], '$.language') END AS language,
       CASE WHEN len(imdb) = 1 THEN imdb[1] END AS id_imdb,
       list_transform(json_extract(d, '$.genres[*]'), lambda g: json_extract_string(g, '$.name')) AS genres,
       replace(json_extract_string(d, '$.url'), 'https://api.example.org/movies/', 'https://www.example.org/movies/') AS url,
       CAST(coalesce(json_array_length(d, '$.genres'), 0) AS BIGINT) AS num_genres,
       CAST(coalesce(json_array_length(d, '$.translations'), 0) AS BIGINT) AS num_translation,
       CAST(coalesce(json_array_length(d, '$.artworks'), 0) AS BIGINT) AS num_artworks,
       len(list_filter(types, lambda t: t = 'Background')) AS num_background,
       len(list_filter(types, lambda t: t = 'Poster')) AS num_poster,
       len(list_filter(types, lambda t: t = 'Icon')) AS num_icon,
       CAST(coalesce(json_array_length(d, '$.people.actors'), 0) AS BIGINT) AS num_actors,
       CAST(coalesce(json_array_length(d, '$.people.directors'), 0) AS BIGINT) AS num_directors,
       CAST(coalesce(json_array_length(d, '$.people.writers'), 0) AS BIGINT) AS num_writers,
       CAST(coalesce(json_array_length(d, '$.people.producers'), 0) AS BIGINT) AS num_producers,
       scrapedate
FROM p
