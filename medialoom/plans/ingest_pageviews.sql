-- Accepted lines of files stored whole, identical lines of a file counted in n.
WITH complete AS (
  SELECT DISTINCT h.dest FROM remote_heads h JOIN stored_objects s ON s.dest = h.dest AND s.size = h.size
  WHERE h.http_status = 200
), f AS (
  SELECT t.source_file, string_split(t.line, ' ') AS x,
         strptime(regexp_extract(t.source_file, '-(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S') AS hour
  FROM traffic_lines t WHERE t.source_file IN (SELECT dest FROM complete)
)
SELECT source_file, strftime(hour, '%Y-%m') AS month, hour, x[1] AS project, x[2] AS title,
       CAST(x[3] AS BIGINT) AS views, CAST(x[4] AS BIGINT) AS bytes, count(*) AS n
FROM f
WHERE len(x) = 4 AND regexp_full_match(x[3], '[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL AND regexp_full_match(x[4], '[0-9]+') AND TRY_CAST(x[4] AS BIGINT) IS NOT NULL
GROUP BY ALL
