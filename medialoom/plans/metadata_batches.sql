-- Batches of ten ids per list in ascending id order, labelled by first and last number.
WITH ids AS (
  SELECT DISTINCT list_date, source_list, ids FROM tracked_ids WHERE ids IS NOT NULL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY list_date, source_list ORDER BY ids) AS k FROM ids
)
SELECT list_date, source_list, (k - 1) // 10 AS batch, min(k) || '-' || max(k) AS label, list(ids ORDER BY k) AS ids
FROM n
GROUP BY list_date, source_list, (k - 1) // 10
