-- Normalized links added, removed and kept per page between consecutive yearly snapshots.
WITH r AS (
  SELECT DISTINCT * EXCLUDE (text), regexp_replace(text, '(?s)<!--.*?-->', '', 'g') AS t
  FROM wiki_revisions WHERE text IS NOT NULL
), l AS (
  SELECT revision_id, u.k, u.line FROM r, unnest(string_split(t, chr(10))) WITH ORDINALITY AS u(line, k)
), h AS (
  SELECT *, CASE
      WHEN regexp_matches(line, '^[ \t]*={6}[ \t]*(.*?\S.*?)[ \t]*={6}[ \t]*$') THEN 6
      WHEN regexp_matches(line, '^[ \t]*={5}[ \t]*(.*?\S.*?)[ \t]*={5}[ \t]*$') THEN 5
      WHEN regexp_matches(line, '^[ \t]*={4}[ \t]*(.*?\S.*?)[ \t]*={4}[ \t]*$') THEN 4
      WHEN regexp_matches(line, '^[ \t]*={3}[ \t]*(.*?\S.*?)[ \t]*={3}[ \t]*$') THEN 3
      WHEN regexp_matches(line, '^[ \t]*={2}[ \t]*(.*?\S.*?)[ \t]*={2}[ \t]*$') THEN 2
    END AS level FROM l
), hn AS (
  SELECT *, CASE level
      WHEN 6 THEN regexp_extract(line, '^[ \t]*={6}[ \t]*(.*?\S.*?)[ \t]*={6}[ \t]*$', 1)
      WHEN 5 THEN regexp_extract(line, '^[ \t]*={5}[ \t]*(.*?\S.*?)[ \t]*={5}[ \t]*$', 1)
      WHEN 4 THEN regexp_extract(line, '^[ \t]*={4}[ \t]*(.*?\S.*?)[ \t]*={4}[ \t]*$', 1)
      WHEN 3 THEN regexp_extract(line, '^[ \t]*={3}[ \t]*(.*?\S.*?)[ \t]*={3}[ \t]*$', 1)
      WHEN 2 THEN regexp_extract(line, '^[ \t]*={2}[ \t]*(.*?\S.*?)[ \t]*={2}[ \t]*$', 1)
    END AS name,
         count(level) OVER (PARTITION BY revision_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section_number,
         coalesce(sum(length(line) + 1) OVER (PARTITION BY revision_id ORDER BY k
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS line_start
  FROM h
), heads AS (
  SELECT revision_id, section_number, name AS section_name, level AS section_level, line_start AS at
  FROM hn WHERE level IS NOT NULL
), g AS (
  SELECT revision_id, regexp_split_to_array(t, '\[\[([^\[\]|#{}<>\n]*)(#([^\[\]|\n]*))?(\|([^\[\]]*))?\]\]') AS gaps, regexp_extract_all(t, '\[\[([^\[\]|#{}<>\n]*)(#([^\[\]|\n]*))?(\|([^\[\]]*))?\]\]', 0) AS ms FROM r
), m AS (
  -- Links of the whole text with the character offset where each starts.
  SELECT g.revision_id, u.j, u.m,
         list_sum(list_transform(list_slice(g.gaps, 1, u.j), lambda x: length(x)))
           + coalesce(list_sum(list_transform(list_slice(g.ms, 1, u.j - 1), lambda x: length(x))), 0) AS at
  FROM g, unnest(g.ms) WITH ORDINALITY AS u(m, j)
), ms AS (
  SELECT m.*, coalesce((SELECT max(h.section_number) FROM heads h WHERE h.revision_id = m.revision_id AND h.at <= m.at), 0)
           AS section_number
  FROM m
), placed AS (
  SELECT ms.revision_id, ms.j, ms.m, ms.section_number, h.section_name, coalesce(h.section_level, 0) AS section_level
  FROM ms LEFT JOIN heads h ON h.revision_id = ms.revision_id AND h.section_number = ms.section_number
), p AS (
  SELECT revision_id, section_number, section_name, section_level, j,
         regexp_extract(m, '\[\[([^\[\]|#{}<>\n]*)(#([^\[\]|\n]*))?(\|([^\[\]]*))?\]\]', 1) AS target, regexp_extract(m, '\[\[([^\[\]|#{}<>\n]*)(#([^\[\]|\n]*))?(\|([^\[\]]*))?\]\]', 2) AS hash_part,
         regexp_extract(m, '\[\[([^\[\]|#{}<>\n]*)(#([^\[\]|\n]*))?(\|([^\[\]]*))?\]\]', 3) AS section, regexp_extract(m, '\[\[([^\[\]|#{}<>\n]*)(#([^\[\]|\n]*))?(\|([^\[\]]*))?\]\]', 4) AS bar_part,
         regexp_extract(m, '\[\[([^\[\]|#{}<>\n]*)(#([^\[\]|\n]*))?(\|([^\[\]]*))?\]\]', 5) AS anchor
  FROM placed
), links AS (
  SELECT r.wiki, r.page_id, r.page_title, r.revision_id, r.revision_parent_id, r.revision_timestamp, r.user_type,
         r.user_username, r.user_id, r.revision_minor,
         row_number() OVER (PARTITION BY p.revision_id ORDER BY p.j) - 1 AS pos,
         CASE WHEN p.target = '' THEN r.page_title ELSE p.target END AS link,
         CASE WHEN p.hash_part <> '' THEN p.section END AS tosection,
         CASE WHEN p.bar_part <> '' THEN p.anchor ELSE p.target END AS anchor,
         p.section_name, CAST(p.section_level AS INTEGER) AS section_level,
         CAST(p.section_number AS INTEGER) AS section_number, r.source_file
  FROM p JOIN r ON r.revision_id = p.revision_id
), d AS (
  SELECT make_date(y, 5, 1) AS snapshot_date FROM range(2001, 2021) t(y)
), c AS (
  SELECT r.wiki, d.snapshot_date, r.page_id, r.page_title, r.revision_id, r.revision_parent_id, r.revision_timestamp,
         row_number() OVER (PARTITION BY r.wiki, r.page_id, d.snapshot_date
                            ORDER BY r.revision_timestamp DESC, r.revision_id DESC) AS k
  FROM wiki_revisions r JOIN d
    ON r.revision_timestamp <= CAST(d.snapshot_date AS TIMESTAMP) AT TIME ZONE 'UTC'
), current_revs AS (
  SELECT wiki, snapshot_date, page_id, page_title, revision_id, revision_parent_id, revision_timestamp FROM c WHERE k = 1
), present AS (
  SELECT DISTINCT wiki, snapshot_date, upper(left(trim(regexp_replace(replace(page_title, '_', ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 1)) || substr(trim(regexp_replace(replace(page_title, '_', ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 2) AS t FROM current_revs
), snap AS (
  SELECT a.wiki, a.snapshot_date, a.page_id, l.page_title, l.revision_id, l.pos, l.link, l.tosection, l.anchor,
         l.section_name, l.section_level, l.section_number,
         EXISTS (SELECT 1 FROM present p WHERE p.wiki = a.wiki AND p.snapshot_date = a.snapshot_date
                 AND p.t = upper(left(trim(regexp_replace(replace(l.link, '_', ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 1)) || substr(trim(regexp_replace(replace(l.link, '_', ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 2)) AS is_active
  FROM current_revs a JOIN links l ON l.revision_id = a.revision_id
), sets AS (
  SELECT DISTINCT wiki, page_id, snapshot_date, upper(left(trim(regexp_replace(replace(link, '_', ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 1)) || substr(trim(regexp_replace(replace(link, '_', ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 2) AS t FROM snap
), pairs AS (
  SELECT wiki, page_id, snapshot_date, lag(snapshot_date) OVER (PARTITION BY wiki, page_id ORDER BY snapshot_date) AS prev_date
  FROM current_revs
)
SELECT p.wiki, p.page_id, p.snapshot_date,
       (SELECT count(*) FROM sets c WHERE c.wiki = p.wiki AND c.page_id = p.page_id AND c.snapshot_date = p.snapshot_date
          AND c.t NOT IN (SELECT o.t FROM sets o WHERE o.wiki = p.wiki AND o.page_id = p.page_id AND o.snapshot_date = p.prev_date)) AS added,
       (SELECT count(*) FROM sets o WHERE o.wiki = p.wiki AND o.page_id = p.page_id AND o.snapshot_date = p.prev_date
          AND o.t NOT IN (SELECT c.t FROM sets c WHERE c.wiki = p.wiki AND c.page_id = p.page_id AND c.snapshot_date = p.snapshot_date)) AS removed,
       (SELECT count(*) FROM sets c WHERE c.wiki = p.wiki AND c.page_id = p.page_id AND c.snapshot_date = p.snapshot_date
          AND c.t IN (SELECT o.t FROM sets o WHERE o.wiki = p.wiki AND o.page_id = p.page_id AND o.snapshot_date = p.prev_date)) AS kept
FROM pairs p WHERE p.prev_date IS NOT NULL
