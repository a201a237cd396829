-- Artworks kept in two or more categories of one popular run and time range.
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
)
SELECT run_id, timerange, deviationid, count(DISTINCT scope) AS n_categories, list(DISTINCT scope ORDER BY scope) AS categories
FROM cand WHERE deviationid IS NOT NULL
GROUP BY run_id, timerange, deviationid
HAVING count(DISTINCT scope) >= 2
