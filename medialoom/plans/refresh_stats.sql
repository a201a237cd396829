-- Fresh counters of ids listed in the days before each stats run, from that run's metadata of the list.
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
