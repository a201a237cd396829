-- Rating or vote changes of each title between consecutive ratings drops where it appears.
WITH own AS (
  SELECT DISTINCT dataset, drop_date, line AS header FROM tsv_lines WHERE dataset = 'title.ratings' AND line_no = 0
), earliest AS (
  SELECT dataset, arg_min(header, drop_date) AS header FROM own GROUP BY dataset
), drops AS (
  SELECT DISTINCT dataset, drop_date FROM tsv_lines WHERE dataset = 'title.ratings'
), heads AS (
  SELECT d.dataset, d.drop_date, string_split(coalesce(o.header, e.header), chr(9)) AS names
  FROM drops d LEFT JOIN own o ON o.dataset = d.dataset AND o.drop_date = d.drop_date
  LEFT JOIN earliest e ON e.dataset = d.dataset
), lines AS (
  SELECT DISTINCT dataset, drop_date, line_no, string_split(line, chr(9)) AS v FROM tsv_lines WHERE dataset = 'title.ratings' AND line_no > 0
), cells AS (
  SELECT l.dataset, l.drop_date, l.line_no, h.names[t.i] AS field, CASE WHEN t.i <= len(l.v) THEN l.v[t.i] END AS raw
  FROM lines l JOIN heads h ON h.dataset = l.dataset AND h.drop_date = l.drop_date,
       unnest(generate_series(1, len(h.names))) AS t(i)
), long AS (
  SELECT drop_date, line_no, field, CASE WHEN raw = '\N' THEN NULL ELSE raw END AS value FROM cells
), wide AS (
  SELECT drop_date, line_no,
         max(value) FILTER (WHERE field = 'tconst') AS tconst,
         max(value) FILTER (WHERE field = 'averageRating') AS rating_text,
         max(value) FILTER (WHERE field = 'numVotes') AS votes_text
  FROM long GROUP BY drop_date, line_no
), typed AS (
  SELECT tconst, drop_date, line_no,
         CASE WHEN regexp_full_match(rating_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(rating_text AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(votes_text, '[0-9]+') THEN TRY_CAST(votes_text AS BIGINT) END AS votes
  FROM wide WHERE tconst IS NOT NULL
), per_drop AS (
  SELECT tconst, drop_date, arg_max_null(rating, line_no) AS rating, arg_max_null(votes, line_no) AS votes
  FROM typed GROUP BY tconst, drop_date
), s AS (
  SELECT tconst, drop_date,
         lag(drop_date) OVER w AS prev_drop_date, lag(rating) OVER w AS prev_rating, rating,
         lag(votes) OVER w AS prev_votes, votes
  FROM per_drop WINDOW w AS (PARTITION BY tconst ORDER BY drop_date)
)
SELECT * FROM s
WHERE prev_drop_date IS NOT NULL AND (prev_rating IS DISTINCT FROM rating OR prev_votes IS DISTINCT FROM votes)
