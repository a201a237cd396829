-- Revisions whose text equals an earlier revision's text of the same page while their parent's text
-- differs, with the first revision that had that text.
WITH r AS (
  SELECT DISTINCT wiki, page_id, revision_id, revision_parent_id, revision_timestamp, user_username, sha256(text) AS h
  FROM wiki_revisions WHERE text IS NOT NULL
), f AS (
  SELECT wiki, page_id, h, min(revision_timestamp) AS t0,
         arg_min(revision_id, (revision_timestamp, revision_id)) AS reverted_to_revision_id
  FROM r GROUP BY ALL
), f2 AS (
  SELECT f.*, (SELECT min(revision_id) FROM r WHERE r.wiki = f.wiki AND r.page_id = f.page_id AND r.h = f.h
                                                AND r.revision_timestamp = f.t0) AS i0
  FROM f
)
SELECT r.wiki, r.page_id, r.revision_id, r.revision_timestamp, r.user_username, f2.reverted_to_revision_id
FROM r
JOIN f2 ON f2.wiki = r.wiki AND f2.page_id = r.page_id AND f2.h = r.h
JOIN r p ON p.wiki = r.wiki AND p.revision_id = r.revision_parent_id
WHERE (r.revision_timestamp > f2.t0 OR (r.revision_timestamp = f2.t0 AND r.revision_id > f2.i0))
  AND p.h <> r.h
