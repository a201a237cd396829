-- 64 MiB blocks of every listed dump file; the last block is short.
WITH j AS (
  SELECT wiki, dump_date, unnest(json_keys(body, '$.jobs')) AS job, body FROM dump_manifests
), f AS (
  SELECT wiki, dump_date, job, unnest(json_keys(json_extract(body, '$.jobs'), '$."' || job || '".files')) AS file, body
  FROM j WHERE job IN ('metahistory7zdump', 'metahistorybz2dump')
), s AS (
  SELECT wiki, dump_date, job, file,
         TRY_CAST(json_extract(json_extract(json_extract(body, '$.jobs'), '$."' || job || '".files'), '$."' || file || '".size') AS BIGINT) AS size
  FROM f
)
SELECT wiki, dump_date, job, file, b AS block_id, lpad(CAST(b AS VARCHAR), 5, '0') AS block_name,
       b * 67108864 AS "offset", least(67108864, size - b * 67108864) AS length
FROM s, range(0, CASE WHEN size > 0 THEN (size + 67108863) // 67108864 ELSE 0 END) t(b)
