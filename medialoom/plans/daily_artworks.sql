-- Daily picks (latest listing per day and artwork) joined to the latest ok metadata element
-- of the same day; picks without metadata drop out.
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
)
SELECT TRY_CAST(p.scope AS DATE) AS featured_day, p.deviationid,
       json_extract_string(a, '$.printid') AS printid,
       make_timestamp(TRY_CAST(json_extract_string(a, '$.published_time') AS BIGINT) * 1000000) AS published_time,
       TRY_STRPTIME(left(json_extract_string(a, '$.daily_deviation.time'), 19), '%Y-%m-%dT%H:%M:%S') AS daily_time,
       json_extract_string(a, '$.url') AS url,
       json_extract_string(a, '$.title') AS title,
       json_extract_string(a, '$.category') AS category,
       json_extract_string(a, '$.category_path') AS category_path,
       json_extract_string(a, '$.author.userid') AS author_userid,
       json_extract_string(a, '$.author.username') AS author_username,
       json_extract_string(a, '$.author.type') AS author_type,
       CASE WHEN json_type(a, '$.allows_comments') = 'BOOLEAN' THEN json_extract(a, '$.allows_comments')::BOOLEAN END AS allows_comments,
       CASE WHEN json_type(a, '$.is_mature') = 'BOOLEAN' THEN json_extract(a, '$.is_mature')::BOOLEAN END AS is_mature,
       CASE WHEN json_type(a, '$.is_downloadable') = 'BOOLEAN' THEN json_extract(a, '$.is_downloadable')::BOOLEAN END AS is_downloadable,
       json_extract_string(m, '$.description') AS description,
       json_extract_string(m, '$.license') AS license,
       CASE WHEN json_type(m, '$.tags') = 'ARRAY'
            THEN list_transform(json_extract(m, '$.tags[*]'), lambda t: json_extract_string(t, '$.tag_name')) END AS tags
FROM picks p JOIN meta ON meta.scope = p.scope AND meta.deviationid = p.deviationid
