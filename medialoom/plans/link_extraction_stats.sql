-- Pages, revisions, revisions with text and links per dump file.
SELECT source_file, count(DISTINCT page_id) AS pages, count(*) AS revisions, count(text) AS revisions_with_text,
       CAST(coalesce(sum(len(regexp_extract_all(regexp_replace(text, '(?s)<!--.*?-->', '', 'g'),
                                  '\[\[([^\[\]|#{}<>\n]*)(?:#([^\[\]|\n]*))?(?:\|([^\[\]]*))?\]\]'))), 0) AS BIGINT) AS links
FROM wiki_revisions
GROUP BY source_file
