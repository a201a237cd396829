-- Ten most viewed artworks per UTC day by the latest sample of the day with a views count.
WITH ok AS (
  SELECT DISTINCT response_id, fetched_at, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'metadata' AND transport_error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Error')
), s AS (
  SELECT json_extract_string(u.e, '$.deviationid') AS deviationid, fetched_at, response_id, u.pos,
         TRY_CAST(json_extract(u.e, '$.stats.views') AS BIGINT) AS views,
         TRY_CAST(json_extract(u.e, '$.stats.favourites') AS BIGINT) AS favourites
  FROM ok, unnest(json_extract(body, '$.metadata[*]')) WITH ORDINALITY AS u(e, pos)
  WHERE json_type(u.e, '$.stats') = 'OBJECT' AND json_extract_string(u.e, '$.deviationid') IS NOT NULL
), d AS (
  SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, deviationid,
         arg_max(views, (fetched_at, response_id, pos)) AS views
  FROM s WHERE views IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, deviationid) AS INTEGER) AS rank,
         deviationid, views
  FROM d
)
SELECT * FROM r WHERE rank <= 10
