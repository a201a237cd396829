-- Revision current at 00:00 UTC of 1 May 2001..2020, per page; ties to the higher id.
WITH d AS (
  SELECT make_date(y, 5, 1) AS snapshot_date FROM range(2001, 2021) t(y)
), c AS (
  SELECT r.wiki, d.snapshot_date, r.page_id, r.page_title, r.revision_id, r.revision_parent_id, r.revision_timestamp,
         row_number() OVER (PARTITION BY r.wiki, r.page_id, d.snapshot_date
                            ORDER BY r.revision_timestamp DESC, r.revision_id DESC) AS k
  FROM wiki_revisions r JOIN d
    ON r.revision_timestamp <= CAST(d.snapshot_date AS TIMESTAMP) AT TIME ZONE 'UTC'
)
SELECT wiki, snapshot_date, page_id, page_title, revision_id, revision_parent_id, revision_timestamp FROM c WHERE k = 1
