"""Sketch-based jobs stay within their stated error bounds of the exact answer.

The exact answers are computed by brute force in DuckDB over the same tables.
"""

import glob
import math
import os

import duckdb
import pytest

from medialoom.plans import archives, links

FOLDERS = ["sf0.01", "odd"]


def _con(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _close_count(got, exact):
    """Within 5% relative, and within 1 when the exact count is below 20."""
    if exact < 20:
        return abs(got - exact) <= 1
    return abs(got - exact) <= 0.05 * exact


# Accepted page-view lines: four space-separated fields with whole-number counts.
ACCEPTED_LINES = """
  SELECT strftime(strptime(regexp_extract(source_file, '-(\\d{8})-\\d{6}', 1), '%Y%m%d'), '%Y-%m') AS month,
         x[1] AS project, x[2] AS title, CAST(x[3] AS BIGINT) AS views
  FROM (SELECT source_file, string_split(line, ' ') AS x FROM traffic_lines)
  WHERE len(x) = 4 AND regexp_full_match(x[3], '[0-9]{1,18}') AND regexp_full_match(x[4], '[0-9]{1,18}')
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_editors_within_bounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = {(r[0], r[1]): r[2:] for r in _con(root).execute("""
        SELECT wiki, strftime(timezone('UTC', revision_timestamp), '%Y-%m') AS month,
               count(DISTINCT user_username), count(*)
        FROM (SELECT DISTINCT * EXCLUDE (text) FROM wiki_revisions) GROUP BY ALL
    """).fetchall()}
    got = {(r["wiki"], r["month"]): r for r in links.approx_distinct_editors(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (editors, edits) in exact.items():
        assert got[k]["edits"] == edits
        assert _close_count(got[k]["editors"], editors)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_titles_within_bounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = _con(root).execute(f"""
        WITH a AS ({ACCEPTED_LINES}), t AS (SELECT month, project, sum(views) AS total FROM a GROUP BY ALL)
        SELECT a.month, a.project, a.title, sum(a.views) / any_value(t.total) AS share
        FROM a JOIN t USING (month, project) WHERE t.total > 0 GROUP BY ALL
    """).fetchall()
    exact = {(m, p, t): s for m, p, t, s in rows}
    got = {(r["month"], r["project"], r["title"]): r["share"] for r in archives.approx_heavy_titles(spark, root).collect()}
    for k, share in exact.items():
        if share >= 0.01:
            assert k in got, k
    for k, share in got.items():
        assert exact.get(k, 0.0) >= 0.009, k
        assert abs(share - exact[k]) <= 0.001, k


@pytest.mark.parametrize("folder", FOLDERS)
def test_view_quantiles_within_bounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    views = {}
    for m, p, v in _con(root).execute(f"SELECT month, project, views FROM ({ACCEPTED_LINES})").fetchall():
        views.setdefault((m, p), []).append(v)
    got = {(r["month"], r["project"]): r for r in archives.approx_view_quantiles(spark, root).collect()}
    assert got.keys() == views.keys()
    for k, vs in views.items():
        vs.sort()
        n = len(vs)
        assert got[k]["lines"] == n
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            x = got[k][col]
            # Ranks (1-based) that the value x occupies in the sorted views.
            lo = sum(1 for v in vs if v < x) + 1
            hi = sum(1 for v in vs if v <= x)
            want = max(1, math.ceil(q * n))
            assert hi >= lo, (k, col, x)
            assert lo - 0.01 * n <= want <= hi + 0.01 * n, (k, col, x, want, lo, hi)
