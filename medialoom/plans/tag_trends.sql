-- Featured artworks per month carrying each tag, tags trimmed of Unicode blanks and lower-cased.
WITH ok AS (
  SELECT DISTINCT response_id, endpoint, scope, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint IN ('daily', 'metadata') AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
), picks AS (
  SELECT scope, json_extract_string(u.e, '$.deviationid') AS deviationid,
         arg_max(u.e, (fetched_at, response_id, u.pos)) AS a
  FROM ok, unnest(json_extract(body, '$.results[*]')) WITH ORDINALITY AS u(e, pos)
  WHERE endpoint = 'daily' AND json_extract_string(u.e, '$.deviationid') IS NOT NULL
  GROUP BY 1, 2
), meta AS (
  SELECT scope, json_extract_string(u.e, '$.deviationid') AS deviationid,
         arg_max(u.e, (fetched_at, response_id, u.pos)) AS m
  FROM ok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
  WHERE endpoint = 'metadata' AND json_extract_string(u.e, '$.deviationid') IS NOT NULL
  GROUP BY 1, 2
), tags AS (
  SELECT TRY_CAST(p.scope AS DATE) AS featured_day, p.deviationid,
         lower(regexp_replace(json_extract_string(t.v, '$.tag_name'), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS tag
  FROM picks p JOIN meta ON meta.scope = p.scope AND meta.deviationid = p.deviationid,
       unnest(json_extract(meta.m, '$.tags[*]')) AS t(v)
)
SELECT strftime(featured_day, '%Y-%m') AS month, tag, count(DISTINCT (featured_day, deviationid)) AS artworks
FROM tags WHERE tag IS NOT NULL AND tag <> ''
GROUP BY 1, 2
