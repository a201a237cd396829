-- Part index lines split on blank runs; wider than two fields are skipped.
WITH f AS (
  SELECT month, line_no, regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS x
  FROM part_index_lines
)
SELECT month, line_no, x[1] AS file, CASE WHEN len(x) >= 2 THEN x[2] END AS lang
FROM f WHERE len(x) <= 2
