-- Final due dates of the id-list stream: each listed id is due on the three days after its list day.
SELECT DISTINCT CAST(list_date + INTERVAL (k) DAY AS DATE) AS due_date, source_list, ids
FROM tracked_ids, range(1, 4) t(k)
WHERE ids IS NOT NULL
