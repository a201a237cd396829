-- Hrefs of every listing page in document order, numbered before sort and parent links are dropped.
WITH p AS (
  SELECT DISTINCT source, month, html FROM listing_pages
), clean AS (
  SELECT source, month,
         regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<script\b.*?</script\s*>', '', 'g') AS h
  FROM p
), tags AS (
  SELECT source, month,
         list_filter(
           list_transform(regexp_extract_all(h, '(?is)<a\s[^>]*>'),
                          lambda t: regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1)),
           lambda v: v <> '') AS vals
  FROM clean
), raw AS (
  SELECT source, month, CAST(u.k - 1 AS BIGINT) AS pos, u.v
  FROM tags, unnest(vals) WITH ORDINALITY AS u(v, k)
), decoded AS (
  SELECT source, month, pos,
         replace(replace(replace(replace(replace(
           CASE WHEN left(v, 1) IN ('"', '''') THEN v[2:-2] ELSE v END,
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS href
  FROM raw
)
SELECT source, month, pos, href FROM decoded
WHERE NOT (starts_with(href, '?') OR starts_with(href, '/'))
