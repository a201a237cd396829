-- Final totals of the page-view line stream per day and project over accepted lines of every file.
WITH f AS (
  SELECT string_split(line, ' ') AS x,
         CAST(strptime(regexp_extract(source_file, '-(\d{8})-\d{6}', 1), '%Y%m%d') AS DATE) AS day
  FROM traffic_lines
)
SELECT day, x[1] AS project, CAST(sum(CAST(x[3] AS BIGINT)) AS BIGINT) AS views, count(*) AS lines
FROM f
WHERE len(x) = 4 AND regexp_full_match(x[3], '[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL AND regexp_full_match(x[4], '[0-9]+') AND TRY_CAST(x[4] AS BIGINT) IS NOT NULL
GROUP BY ALL
