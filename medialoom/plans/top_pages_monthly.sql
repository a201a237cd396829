-- Twenty most viewed titles per project and month over the loaded page views.
WITH complete AS (
  SELECT DISTINCT h.dest FROM remote_heads h JOIN stored_objects s ON s.dest = h.dest AND s.size = h.size
  WHERE h.http_status = 200
), f AS (
  SELECT t.source_file, string_split(t.line, ' ') AS x,
         strptime(regexp_extract(t.source_file, '-(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S') AS hour
  FROM traffic_lines t WHERE t.source_file IN (SELECT dest FROM complete)
), ok AS (
  SELECT strftime(hour, '%Y-%m') AS month, x[1] AS project, x[2] AS title, CAST(x[3] AS BIGINT) AS views
  FROM f WHERE len(x) = 4 AND regexp_full_match(x[3], '[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL AND regexp_full_match(x[4], '[0-9]+') AND TRY_CAST(x[4] AS BIGINT) IS NOT NULL
), t AS (
  SELECT month, project, title, sum(views) AS views FROM ok GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, project ORDER BY views DESC, title COLLATE "C") AS INTEGER) AS rank
  FROM t
)
SELECT month, project, rank, title, CAST(views AS BIGINT) AS views FROM r WHERE rank <= 20
