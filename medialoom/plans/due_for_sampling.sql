-- Ids due on days d+1..d+3 after each listing day, with the first listing day.
SELECT CAST(list_date + INTERVAL (k) DAY AS DATE) AS due_date, source_list, ids, min(list_date) AS first_listed
FROM tracked_ids, range(1, 4) t(k)
WHERE ids IS NOT NULL
GROUP BY ALL
