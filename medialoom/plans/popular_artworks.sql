-- Latest kept candidate per run, time range, requested category and artwork, joined to the latest
-- ok metadata element of the run with the same scope.
WITH r AS (
  SELECT DISTINCT response_id, run_id, scope, timerange, seq, "offset", transport_error, body
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses WHERE endpoint = 'popular'
), a AS (
  SELECT *, (body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') AS is_object FROM r
), b AS (
  SELECT *,
    (transport_error IS NULL AND is_object AND NOT json_exists(body, '$.Error')
     AND coalesce(json_type(body, '$.results') = 'ARRAY', false)) AS ok,
    CASE WHEN is_object AND json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') END AS n,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.estimated_total') AS BIGINT) END AS est,
    CASE WHEN is_object AND json_type(body, '$.has_more') = 'BOOLEAN' THEN json_extract(body, '$.has_more')::BOOLEAN END AS has_more
  FROM a
), c AS (
  SELECT *,
    ok AND n < 24 AND coalesce("offset" >= est - 24, false) AS is_last,
    ok AND n < 24 AND NOT coalesce("offset" >= est - 24, false) AS is_short,
    ok AND (n = 0 OR coalesce(has_more = false, false)) AS stops
  FROM b
), d AS (
  SELECT *,
    sum(CAST(is_short AS INTEGER)) OVER (PARTITION BY run_id, scope, timerange ORDER BY seq, response_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shorts,
    coalesce(bool_or(stops) OVER (PARTITION BY run_id, scope, timerange ORDER BY seq, response_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ended
  FROM c
), l AS (
  SELECT *,
    CASE
      WHEN ended THEN 'after_end'
      WHEN NOT ok THEN 'failed'
      WHEN n = 24 THEN 'full'
      WHEN n > 24 THEN 'oversize'
      WHEN is_last THEN 'last'
      WHEN shorts % 3 = 0 THEN 'accepted_short'
      ELSE 'retry'
    END AS label
  FROM d
), kept AS (
  SELECT response_id, run_id, scope, timerange, seq, "offset", body FROM l
  WHERE label IN ('full', 'last', 'accepted_short') AND "offset" < 5000
    AND timerange IN ('24hr', '3days', '1week', '1month', 'alltime')
), cand AS (
  SELECT response_id, run_id, scope, timerange, seq, "offset", u.pos, u.e,
         json_extract_string(u.e, '$.deviationid') AS deviationid
  FROM kept, unnest(json_extract(body, '$.results[*]')) WITH ORDINALITY AS u(e, pos)
), picks AS (
  SELECT run_id, timerange, scope, deviationid, arg_max(e, (seq, pos, response_id)) AS a
  FROM cand WHERE deviationid IS NOT NULL GROUP BY ALL
), mok AS (
  SELECT DISTINCT response_id, run_id, scope, seq, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'metadata' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
), meta AS (
  SELECT run_id, scope, json_extract_string(u.e, '$.deviationid') AS deviationid,
         arg_max(u.e, (seq, u.pos, response_id)) AS m
  FROM mok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
  WHERE json_extract_string(u.e, '$.deviationid') IS NOT NULL
  GROUP BY ALL
), runs AS (
  SELECT run_id, CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP) AS run_time FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses GROUP BY run_id
)
SELECT p.run_id, p.timerange, p.scope AS popular_category, p.deviationid,
       json_extract_string(a, '$.printid') AS printid,
       make_timestamp(TRY_CAST(json_extract_string(a, '$.published_time') AS BIGINT) * 1000000) AS published_time,
       r.run_time AS popular_time,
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
FROM picks p
JOIN meta ON meta.run_id = p.run_id AND meta.scope = p.scope AND meta.deviationid = p.deviationid
JOIN runs r ON r.run_id = p.run_id
