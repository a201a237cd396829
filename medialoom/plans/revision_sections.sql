-- Heading lines of every revision's text (comments removed): number, level and name in text order.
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
         count(level) OVER (PARTITION BY revision_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section_number
  FROM h
)
SELECT revision_id, CAST(section_number AS INTEGER) AS section_number, CAST(level AS INTEGER) AS section_level,
       name AS section_name
FROM hn WHERE level IS NOT NULL
