-- One engagement point per artwork, observation day and list from the daily, popular and refresh
-- samples; the latest sample of the day wins, ties to the higher run id.
WITH daily AS (
    WITH runs AS (
      SELECT run_id, date_trunc('millisecond', CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP)) AS run_time
      FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses GROUP BY run_id
    ), ok AS (
      SELECT DISTINCT response_id, run_id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
      WHERE endpoint = 'metadata' AND regexp_full_match(scope, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
        AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
    ), e AS (
      SELECT run_id, fetched_at, response_id, u.pos, json_extract_string(u.e, '$.deviationid') AS deviationid,
             json_extract(u.e, '$.stats') AS s
      FROM ok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
    ), w AS (
      SELECT run_id, deviationid, arg_max(s, (fetched_at, response_id, pos)) AS s
      FROM e WHERE deviationid IS NOT NULL AND s IS NOT NULL AND json_type(s) = 'OBJECT'
      GROUP BY run_id, deviationid
    )
    SELECT w.run_id, w.deviationid, r.run_time AS stats_time,
           TRY_CAST(json_extract(s, '$.views') AS BIGINT) AS views,
           TRY_CAST(json_extract(s, '$.views_today') AS BIGINT) AS views_today,
           TRY_CAST(json_extract(s, '$.favourites') AS BIGINT) AS favourites,
           TRY_CAST(json_extract(s, '$.comments') AS BIGINT) AS comments,
           TRY_CAST(json_extract(s, '$.downloads') AS BIGINT) AS downloads,
           TRY_CAST(json_extract(s, '$.downloads_today') AS BIGINT) AS downloads_today
    FROM w JOIN runs r ON r.run_id = w.run_id
), popular AS (
    WITH runs AS (
      SELECT run_id, date_trunc('millisecond', CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP)) AS run_time
      FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses GROUP BY run_id
    ), ok AS (
      SELECT DISTINCT response_id, run_id, seq, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
      WHERE endpoint = 'metadata' AND run_id IN (SELECT run_id FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses WHERE endpoint = 'popular')
        AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
        AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
    ), e AS (
      SELECT run_id, seq, response_id, u.pos, json_extract_string(u.e, '$.deviationid') AS deviationid,
             json_extract(u.e, '$.stats') AS s
      FROM ok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
    ), w AS (
      SELECT run_id, deviationid, arg_max(s, (seq, pos, response_id)) AS s
      FROM e WHERE deviationid IS NOT NULL AND s IS NOT NULL AND json_type(s) = 'OBJECT'
      GROUP BY run_id, deviationid
    )
    SELECT w.run_id, w.deviationid, r.run_time AS stats_time,
           TRY_CAST(json_extract(s, '$.views') AS BIGINT) AS views,
           TRY_CAST(json_extract(s, '$.views_today') AS BIGINT) AS views_today,
           TRY_CAST(json_extract(s, '$.favourites') AS BIGINT) AS favourites,
           TRY_CAST(json_extract(s, '$.comments') AS BIGINT) AS comments,
           TRY_CAST(json_extract(s, '$.downloads') AS BIGINT) AS downloads,
           TRY_CAST(json_extract(s, '$.downloads_today') AS BIGINT) AS downloads_today
    FROM w JOIN runs r ON r.run_id = w.run_id
), refresh AS (
    WITH runs AS (
      SELECT run_id, CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP) AS t FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses GROUP BY run_id
    ), ok AS (
      SELECT DISTINCT response_id, run_id, scope, seq, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
      WHERE endpoint = 'metadata' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
        AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
        AND NOT regexp_full_match(scope, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(scope, '/')
    ), e AS (
      SELECT run_id, scope AS source_list, seq, response_id, u.pos,
             json_extract_string(u.e, '$.deviationid') AS deviationid, json_extract(u.e, '$.stats') AS s
      FROM ok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
    ), m AS (
      SELECT run_id, source_list, deviationid, arg_max_null(s, (seq, pos, response_id)) AS s
      FROM e WHERE deviationid IS NOT NULL GROUP BY ALL
    ), lists AS (
      SELECT DISTINCT list_date, source_list, ids FROM tracked_ids WHERE ids IS NOT NULL
    )
    SELECT m.run_id, m.source_list, m.deviationid, date_trunc('millisecond', r.t) AS stats_time,
           TRY_CAST(json_extract(s, '$.views') AS BIGINT) AS views,
           TRY_CAST(json_extract(s, '$.views_today') AS BIGINT) AS views_today,
           TRY_CAST(json_extract(s, '$.favourites') AS BIGINT) AS favourites,
           TRY_CAST(json_extract(s, '$.comments') AS BIGINT) AS comments,
           TRY_CAST(json_extract(s, '$.downloads') AS BIGINT) AS downloads,
           TRY_CAST(json_extract(s, '$.downloads_today') AS BIGINT) AS downloads_today
    FROM m JOIN runs r ON r.run_id = m.run_id
    WHERE EXISTS (
      SELECT 1 FROM lists l
      WHERE l.source_list = m.source_list AND l.ids = m.deviationid
        AND l.list_date BETWEEN CAST(r.t AS DATE) - 3 AND CAST(r.t AS DATE) - 1
    )
), ranges AS (
  SELECT DISTINCT run_id, 'popular-' || timerange AS source_list FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'popular' AND timerange IS NOT NULL
), s AS (
  SELECT run_id, deviationid, 'daily' AS source_list, stats_time, views, favourites, comments, downloads FROM daily
  UNION ALL
  SELECT p.run_id, p.deviationid, r.source_list, p.stats_time, p.views, p.favourites, p.comments, p.downloads
  FROM popular p JOIN ranges r ON r.run_id = p.run_id
  UNION ALL
  SELECT run_id, deviationid, source_list, stats_time, views, favourites, comments, downloads FROM refresh
)
SELECT deviationid, CAST(stats_time AS DATE) AS obs_day, source_list,
       max(stats_time) AS stats_time,
       arg_max_null(views, (stats_time, run_id)) AS views,
       arg_max_null(favourites, (stats_time, run_id)) AS favourites,
       arg_max_null(comments, (stats_time, run_id)) AS comments,
       arg_max_null(downloads, (stats_time, run_id)) AS downloads
FROM s
GROUP BY deviationid, CAST(stats_time AS DATE), source_list
