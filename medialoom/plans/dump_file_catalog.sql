-- Files of the listed history jobs of every manifest, with source URL, size and destination key.
WITH m AS (
  SELECT wiki, dump_date, body FROM dump_manifests WHERE json_valid(body)
), j AS (
  SELECT wiki, dump_date, body, job FROM m, unnest(json_keys(body, '$.jobs')) AS u(job)
  WHERE job IN ('metahistory7zdump', 'metahistorybz2dump')
), f AS (
  SELECT wiki, dump_date, job, file, json_extract(body, '$.jobs."' || job || '".files."' || file || '"') AS meta
  FROM j, unnest(json_keys(body, '$.jobs."' || job || '".files')) AS u(file)
)
SELECT wiki, dump_date, job, file,
       'https://dumps.example.org' || json_extract_string(meta, '$.url') AS url,
       TRY_CAST(json_extract(meta, '$.size') AS BIGINT) AS size,
       'dumps/' || regexp_replace(wiki, 'wiki$', '') || '/' || strftime(dump_date, '%Y%m%d') || '/' || job || '/' || file AS dest
FROM f
