-- Edits, distinct editors, pages and minor edits per wiki, UTC year and user type.
SELECT wiki, CAST(year(revision_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS year, user_type,
       count(*) AS edits, count(DISTINCT user_username) AS editors, count(DISTINCT page_id) AS pages,
       count(*) FILTER (WHERE revision_minor) AS minor_edits
FROM wiki_revisions
GROUP BY ALL
