-- Flat series of the seeds' latest ok documents (rejects left out) with the run's image and
-- episode counts.
WITH seeds AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END AS id FROM crawl_seeds
  WHERE seed_list = 'series' AND CASE WHEN regexp_full_match(trim(seed_value), '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(trim(seed_value), '^[+-]?[0-9]+') AS BIGINT) END IS NOT NULL
), ok AS (
  SELECT DISTINCT response_id, run_id, TRY_CAST(scope AS BIGINT) AS id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'series' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')
), latest AS (
  SELECT id, run_id, json_extract(body, '$.data') AS d FROM ok WHERE id IN (SELECT id FROM seeds)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
), r AS (
  SELECT id, run_id, d,
    CASE
      WHEN coalesce(json_type(d, '$.aliases'), 'NULL') = 'NULL' THEN 'null_aliases'
      WHEN coalesce(json_type(d, '$.genre'), 'NULL') = 'NULL' THEN 'null_genre'
      WHEN coalesce(trim(json_extract_string(d, '$.firstAired')), '') <> ''
       AND TRY_CAST(trim(json_extract_string(d, '$.firstAired')) AS DATE) IS NULL THEN 'bad_firstAired'
      WHEN coalesce(trim(json_extract_string(d, '$.added')), '') <> ''
       AND TRY_CAST(trim(json_extract_string(d, '$.added')) AS TIMESTAMP) IS NULL THEN 'bad_added'
    END AS reason
  FROM latest
), imgs AS (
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
), eps AS (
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
), runs AS (
  SELECT run_id, min(fetched_at) AS scrapedate FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses GROUP BY run_id
), flat AS (
  SELECT TRY_CAST(json_extract(d, '$.id') AS BIGINT) AS id, r.run_id,
         json_extract_string(d, '$.seriesId') AS seriesId, json_extract_string(d, '$.seriesName') AS seriesName,
         CASE WHEN json_type(d, '$.aliases') = 'ARRAY' THEN list_transform(json_extract(d, '$.aliases[*]'), lambda x: json_extract_string(x, '$')) END AS aliases,
         json_extract_string(d, '$.season') AS season, json_extract_string(d, '$.status') AS status,
         CASE WHEN trim(json_extract_string(d, '$.firstAired')) <> '' THEN TRY_CAST(trim(json_extract_string(d, '$.firstAired')) AS TIMESTAMP) END AS firstAired,
         json_extract_string(d, '$.network') AS network, json_extract_string(d, '$.networkId') AS networkId, json_extract_string(d, '$.runtime') AS runtime, json_extract_string(d, '$.language') AS language,
         CASE WHEN json_type(d, '$.genre') = 'ARRAY' THEN list_transform(json_extract(d, '$.genre[*]'), lambda x: json_extract_string(x, '$')) END AS genre,
         TRY_CAST(json_extract(d, '$.lastUpdated') AS BIGINT) AS lastUpdated,
         json_extract_string(d, '$.airsDayOfWeek') AS airsDayOfWeek, json_extract_string(d, '$.airsTime') AS airsTime, json_extract_string(d, '$.rating') AS rating, json_extract_string(d, '$.imdbId') AS imdbId,
         CASE WHEN trim(json_extract_string(d, '$.added')) <> '' THEN TRY_CAST(trim(json_extract_string(d, '$.added')) AS TIMESTAMP) END AS added,
         TRY_CAST(json_extract(d, '$.siteRating') AS DOUBLE) AS siteRating,
         TRY_CAST(json_extract(d, '$.siteRatingCount') AS BIGINT) AS siteRatingCount,
         json_extract_string(d, '$.slug') AS slug, ru.scrapedate
  FROM r JOIN runs ru ON ru.run_id = r.run_id
  WHERE r.reason IS NULL
)
SELECT f.* EXCLUDE (run_id),
       coalesce(i.img_fanart, 0) AS img_fanart, coalesce(i.img_poster, 0) AS img_poster,
       coalesce(i.img_season, 0) AS img_season, coalesce(i.img_seasonwide, 0) AS img_seasonwide,
       coalesce(i.img_series, 0) AS img_series, coalesce(e.num_episodes, 0) AS num_episodes
FROM flat f
LEFT JOIN imgs i ON i.run_id = f.run_id AND i.id = f.id
LEFT JOIN eps e ON e.run_id = f.run_id AND e.id = f.id
