-- Hourly views and distinct titles per project, with the hour's rejected lines.
WITH complete AS (
  SELECT DISTINCT h.dest FROM remote_heads h JOIN stored_objects s ON s.dest = h.dest AND s.size = h.size
  WHERE h.http_status = 200
), f AS (
  SELECT string_split(t.line, ' ') AS x,
         strptime(regexp_extract(t.source_file, '-(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S') AS hour
  FROM traffic_lines t WHERE t.source_file IN (SELECT dest FROM complete)
), tagged AS (
  SELECT hour, x, len(x) = 4 AND regexp_full_match(x[3], '[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL AND regexp_full_match(x[4], '[0-9]+') AND TRY_CAST(x[4] AS BIGINT) IS NOT NULL AS ok
  FROM f
), rej AS (SELECT hour, count(*) AS rejected FROM tagged WHERE NOT ok GROUP BY hour)
SELECT a.hour, a.x[1] AS project, CAST(sum(CAST(a.x[3] AS BIGINT)) AS BIGINT) AS views,
       count(DISTINCT a.x[2]) AS titles, coalesce(any_value(r.rejected), 0) AS rejected
FROM tagged a LEFT JOIN rej r ON r.hour = a.hour
WHERE a.ok
GROUP BY a.hour, a.x[1]
