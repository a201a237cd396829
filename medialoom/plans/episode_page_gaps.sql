-- Expected episode pages with no ok response, per series and run; only page 1 when page 1 failed.
WITH e AS (
  SELECT DISTINCT response_id, run_id, TRY_CAST(scope AS BIGINT) AS id, page, seq, transport_error, body FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses) AS api_responses
  WHERE endpoint = 'episodes' AND TRY_CAST(scope AS BIGINT) IS NOT NULL
), s AS (
  SELECT *, (transport_error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND NOT json_exists(body, '$.Error') AND NOT json_exists(body, '$.error')) AS ok
  FROM e
), b AS (
  SELECT *, CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.links.last') AS BIGINT) END AS last FROM s
), g AS (
  SELECT run_id, id,
         coalesce(arg_max(last, (seq, response_id)) FILTER (WHERE last > 1), 1) AS bound,
         bool_or(ok AND page = 1) AS first_ok
  FROM b GROUP BY run_id, id
)
SELECT g.run_id, g.id, CAST(p.page AS BIGINT) AS page
FROM g, unnest(generate_series(1, CASE WHEN g.first_ok THEN g.bound ELSE 1 END)) AS p(page)
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ok AND b.run_id = g.run_id AND b.id = g.id AND b.page = p.page)
