-- Long form of every dated TSV drop: one row per data line and header field, '\N' as null.
WITH own AS (
  SELECT DISTINCT dataset, drop_date, line AS header FROM tsv_lines WHERE line_no = 0
), earliest AS (
  SELECT dataset, arg_min(header, drop_date) AS header FROM own GROUP BY dataset
), drops AS (
  SELECT DISTINCT dataset, drop_date FROM tsv_lines
), heads AS (
  SELECT d.dataset, d.drop_date, string_split(coalesce(o.header, e.header), chr(9)) AS names
  FROM drops d LEFT JOIN own o ON o.dataset = d.dataset AND o.drop_date = d.drop_date
  LEFT JOIN earliest e ON e.dataset = d.dataset
), lines AS (
  SELECT DISTINCT dataset, drop_date, line_no, string_split(line, chr(9)) AS v FROM tsv_lines WHERE line_no > 0
), cells AS (
  SELECT l.dataset, l.drop_date, l.line_no, h.names[t.i] AS field, CASE WHEN t.i <= len(l.v) THEN l.v[t.i] END AS raw
  FROM lines l JOIN heads h ON h.dataset = l.dataset AND h.drop_date = l.drop_date,
       unnest(generate_series(1, len(h.names))) AS t(i)
)
SELECT dataset, drop_date, line_no, field, CASE WHEN raw = '\N' THEN NULL ELSE raw END AS value,
       CASE WHEN regexp_full_match(raw, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(raw AS DOUBLE) END AS num_value
FROM cells
