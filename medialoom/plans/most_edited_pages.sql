-- Ten most edited pages per wiki and UTC year; ties by page id.
WITH p AS (
  SELECT wiki, CAST(year(revision_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS year, page_id,
         count(*) AS edits, count(DISTINCT user_username) AS editors,
         arg_max(page_title, (revision_timestamp, revision_id)) AS page_title
  FROM wiki_revisions GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY wiki, year ORDER BY edits DESC, page_id) AS INTEGER) AS rank FROM p
)
SELECT wiki, year, rank, page_id, page_title, edits, editors FROM r WHERE rank <= 10
