-- Per category crawl: attempts, kept pages and rows below the 5,000 offset cap, final offset and
-- why the crawl stopped.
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
), p AS (
  SELECT *,
    CASE WHEN label = 'full' THEN "offset" + 24
         WHEN label IN ('last', 'accepted_short') THEN "offset" + n
         ELSE "offset" END AS next_offset,
    label IN ('full', 'last', 'accepted_short') AND "offset" < 5000 AS kept
  FROM l
), g AS (
  SELECT run_id, scope, timerange, count(*) AS attempts,
         count(*) FILTER (WHERE kept) AS kept_pages,
         coalesce(sum(n) FILTER (WHERE kept), 0) AS kept_rows,
         arg_max_null(next_offset, (seq, response_id)) FILTER (WHERE label <> 'after_end') AS final_offset,
         arg_max_null(has_more, (seq, response_id)) FILTER (WHERE label <> 'after_end' AND ok) AS last_has_more,
         arg_max_null(n, (seq, response_id)) FILTER (WHERE label <> 'after_end' AND ok) AS last_n
  FROM p GROUP BY run_id, scope, timerange
)
SELECT run_id, scope AS category, timerange, attempts, kept_pages, CAST(kept_rows AS BIGINT) AS kept_rows,
       CAST(final_offset AS BIGINT) AS final_offset,
       CASE WHEN final_offset >= 5000 THEN 'cap'
            WHEN last_has_more = false THEN 'no_more'
            WHEN last_n = 0 THEN 'empty'
            ELSE 'open' END AS stop_reason
FROM g
