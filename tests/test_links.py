import datetime as dt
import random
import re

import numpy as np
import pytest

from medialoom.operators.graph import connected_components, pagerank
from medialoom.plans.links import build_link_churn, build_link_graph_degrees, build_revisions_as_of, build_yearly_link_snapshots

from result_rows import rows

LINK = re.compile(r"\[\[([^\[\]|#{}<>\n]*)(?:#([^\[\]|\n]*))?(?:\|([^\[\]]*))?\]\]")
HEAD = re.compile(r"^[ \t]*(={2,6})[ \t]*(.*?\S.*?)[ \t]*\1[ \t]*$", re.M)


def brute_links(title, text):
    """Line-by-line reading of the link rules, independent of the Spark code."""
    if text is None:
        return []
    text = re.sub(r"<!--.*?-->", "", text, flags=re.S)
    heads = [(m.start(), len(m.group(1)), m.group(2)) for m in HEAD.finditer(text)]
    out = []
    for m in LINK.finditer(text):
        before = [h for h in heads if h[0] <= m.start()]
        num = len(before)
        name, level = (before[-1][2], before[-1][1]) if before else (None, 0)
        g1 = m.group(1)
        out.append((g1 or title, m.group(2), m.group(3) if m.group(3) is not None else g1, name, level, num))
    return out


# Made-up wikitext for the tests, with odd cases: nested, unclosed, commented
# and self links, empty parts, headings of several levels and Unicode names.
TEXTS = [
    "intro [[a_b#s1|x]] [[#Top]] [[c|]] <!-- [[hidden]] -->[[File:x|[[inner]]]] [[unclosed\n== Head ==\n[[d#]] [[e]]\n",
    "==Ünïcode  name==\n[[q]]\n  ===  Deep ===  \ntext [[r|s|t]]\n==== x ==\n[[u]]",
    None,
    "",
    "no links at all\n= not a heading =\n",
    "== A ==\n== B ==\n[[b]]<!-- open comment [[c]]",
    "[[x]][[x]]\n======six======\n[[y#z|w]]",
    # Piped links whose anchor runs over one or two heading lines, and near misses.
    "intro [[a|x\n== H ==\ny]] after [[b]]\n",
    "== A ==\n[[p|one\n=== B ===\ntwo\n== C ==\nthree]] [[q]]",
    "[[x|open\n== H ==\n[[y]] ]]",
    "[[a|b\n== H ==\nno close",
    "[[k]] [[m#s|n\n== H ==\n]] [[r|\n== I ==\n]]",
]


def _revisions(spark, revs):
    return spark.createDataFrame(
        revs, "wiki string, page_id long, page_title string, revision_id long, revision_parent_id long, "
        "revision_timestamp timestamp, text string",
    )


def random_history(seed=7, pages=6, per_page=30):
    rnd = random.Random(seed)
    revs, rid = [], 1
    for p in range(1, pages + 1):
        for _ in range(rnd.randint(0, per_page)):
            y = rnd.randint(1999, 2021)
            ts = dt.datetime(y, rnd.choice([4, 5, 5, 6]), 1, rnd.choice([0, 0, 13]), 0, rnd.choice([0, 0, 1]))
            targets = rnd.sample([f"P{q}" for q in range(1, pages + 3)] + ["p_1", " P2 "], 3)
            text = " ".join(f"[[{t}]]" for t in targets)
            revs.append(("w", p, f"P{p}", rid, None, ts, text))
            rid += 1
    return revs


def test_revisions_as_of_brute_force(spark):
    revs = random_history()
    got = rows(build_revisions_as_of(_revisions(spark, revs)).select("snapshot_date", "page_id", "revision_id"))
    want = []
    for y in range(2001, 2021):
        cut = dt.datetime(y, 5, 1)
        for p in {r[1] for r in revs}:
            cand = [r for r in revs if r[1] == p and r[5] <= cut]
            if cand:
                best = max(cand, key=lambda r: (r[5], r[3]))
                want.append((dt.date(y, 5, 1), p, best[3]))
    assert got == sorted(want, key=lambda t: tuple(str(x) for x in t))


def test_snapshots_and_churn_brute_force(spark):
    revs = random_history(seed=3)
    df = _revisions(spark, revs)
    asof = {(r["snapshot_date"], r["page_id"]): r["revision_id"] for r in build_revisions_as_of(df).collect()}
    text = {r[3]: (r[2], r[6]) for r in revs}
    norm = lambda s: (lambda t: t[:1].upper() + t[1:])(" ".join(s.replace("_", " ").split()))
    present = {}
    for (d, p), rid in asof.items():
        present.setdefault(d, set()).add(norm(text[rid][0]))
    snap = build_yearly_link_snapshots(df).select("snapshot_date", "page_id", "pos", "link", "is_active")
    want = []
    for (d, p), rid in asof.items():
        for pos, l in enumerate(brute_links(*text[rid])):
            want.append((d, p, pos, l[0], norm(l[0]) in present[d]))
    assert rows(snap) == sorted(want, key=lambda t: tuple(str(x) for x in t))

    churn = rows(build_link_churn(df).select("page_id", "snapshot_date", "added", "removed", "kept"))
    want = []
    for (d, p), rid in asof.items():
        prev = dt.date(d.year - 1, 5, 1)
        if (prev, p) in asof:
            cur = {norm(l[0]) for l in brute_links(*text[rid])}
            old = {norm(l[0]) for l in brute_links(*text[asof[(prev, p)]])}
            want.append((p, d, len(cur - old), len(old - cur), len(cur & old)))
    assert churn == sorted(want, key=lambda t: tuple(str(x) for x in t))


def _graphs(spark, seed=11):
    rnd = random.Random(seed)
    nodes, edges = [], []
    for g in range(3):
        n = rnd.randint(1, 25)
        ids = rnd.sample(range(100, 200), n)
        nodes += [(g, v) for v in ids]
        for _ in range(rnd.randint(0, 3 * n)):
            edges.append((g, rnd.choice(ids), rnd.choice(ids)))
    return (
        spark.createDataFrame(nodes, "g int, page_id long"),
        spark.createDataFrame(edges, "g int, src long, dst long"),
        nodes, edges,
    )


def brute_pagerank(ids, edges, d=0.85):
    ids = sorted(ids)
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    es = sorted(set(edges))
    out = np.zeros(n)
    for u, _ in es:
        out[ix[u]] += 1
    m = np.zeros((n, n))
    for u, v in es:
        m[ix[v], ix[u]] += 1.0 / out[ix[u]]
    dang = np.where(out == 0, 1.0 / n, 0.0)
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dang))
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(ids, r))


def test_texts_are_not_shuffled(spark, tmp_path):
    _revisions(spark, random_history()).write.parquet(str(tmp_path / "revisions"))
    snapshots = build_yearly_link_snapshots(spark.read.parquet(str(tmp_path / "revisions")))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # plan as for large tables
    try:
        plan = snapshots._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    lines = re.findall(r"(?m)^[ :]*[+:]- .*", plan)
    depth = [line.index("- ") for line in lines]
    [at] = [k for k, line in enumerate(lines) if re.search(r"FileScan.*\btext#", line)]
    while "posexplode" not in lines[at]:
        assert "Exchange" not in lines[at]
        at = max(k for k in range(at) if depth[k] < depth[at])


def test_degrees_of_odd_pages(spark):
    at = dt.datetime(2019, 6, 1)
    columns = "wiki string, page_id long, page_title string, revision_id long, revision_parent_id long, revision_timestamp timestamp, text string"
    pages = [
        ("w", 1, "A", 1, "[[B]] [[b]] [[B]] [[A]] [[Gone]]"), ("w", 2, "B", 2, "[[C]]"), ("w", 3, "C", 3, None), ("w", 4, "b", 4, "[[A]]"), ("w", 4, "b", 4, "[[A]]"),
        ("w", 5, None, 5, "[[A]]"), ("w", 6, "Lone", 6, ""), (None, 7, "N", 7, "[[N]]"), ("w", None, "P", 8, "[[A]]"), ("v", 1, "A", 9, "[[B]]"),
    ]
    found = build_link_graph_degrees(spark.createDataFrame([(w, p, t, r, None, at, text) for w, p, t, r, text in pages], columns))
    # Links are read from the texts once for both counts.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("posexplode") == 1
    assert sorted((r.wiki or "", r.page_id or 0, r.out_degree, r.in_degree) for r in found.collect()) == [
        ("", 7, 0, 0), ("v", 1, 0, 0), ("w", 0, 0, 0), ("w", 1, 3, 3), ("w", 2, 1, 1), ("w", 3, 0, 1), ("w", 4, 1, 1), ("w", 5, 1, 0), ("w", 6, 0, 0),
    ]


def test_pagerank_matches_linear_solve(spark):
    nodes, edges, nl, el = _graphs(spark)
    got = pagerank(nodes, edges, ["g"]).collect()
    for g in {x[0] for x in nl}:
        want = brute_pagerank([v for h, v in nl if h == g], [(u, v) for h, u, v in el if h == g])
        mine = {r["page_id"]: r["rank"] for r in got if r["g"] == g}
        assert mine.keys() == want.keys()
        for v, r in want.items():
            assert abs(mine[v] - r) <= 1e-6 * r


def test_pagerank_adds_the_shrinking_total_at_once(spark):
    ids = list(range(20))  # all link to all, but the last links to none: each step passes on 19/20 of the last change
    links = [(u, v) for u in ids[:-1] for v in ids if u != v]
    nodes = spark.createDataFrame([(1, v) for v in ids], "g int, page_id long")
    edges = spark.createDataFrame([(1, u, v) for u, v in links], "g int, src long, dst long")
    got = {r["page_id"]: r["rank"] for r in pagerank(nodes, edges, ["g"], max_iter=24).collect()}
    for v, r in brute_pagerank(ids, links).items():
        assert abs(got[v] - r) <= 1e-7 * r


def test_components_match_union_find(spark):
    nodes, edges, nl, el = _graphs(spark, seed=5)
    got = rows(connected_components(nodes, edges, ["g"]))
    want = []
    for g in {x[0] for x in nl}:
        comp = {v: {v} for h, v in nl if h == g}
        for h, u, v in el:
            if h == g and comp[u] is not comp[v]:
                merged = comp[u] | comp[v]
                for x in merged:
                    comp[x] = merged
        want += [(g, v, min(c), len(c)) for v, c in comp.items()]
    assert got == sorted(want, key=lambda t: tuple(str(x) for x in t))


def test_identity_reverts_against_plain_python(spark):
    from medialoom.plans.links import build_identity_reverts

    t = dt.datetime
    # Made-up page histories: a revert to the first text, a revert two steps back, an unchanged
    # save (parent has the same text), a revert whose parent is missing, null text, and two
    # edits in the same second.
    data = [
        ("w", 1, 10, None, t(2020, 1, 1, 0, 0, 0), "a", "A"),
        ("w", 1, 11, 10, t(2020, 1, 2, 0, 0, 0), "b", "B"),
        ("w", 1, 12, 11, t(2020, 1, 3, 0, 0, 0), "c", "A"),
        ("w", 1, 13, 12, t(2020, 1, 4, 0, 0, 0), "c", "A"),
        ("w", 1, 14, 13, t(2020, 1, 5, 0, 0, 0), "d", "C"),
        ("w", 1, 15, 14, t(2020, 1, 6, 0, 0, 0), "e", "D"),
        ("w", 1, 16, 15, t(2020, 1, 7, 0, 0, 0), "f", "C"),
        ("w", 1, 17, 99, t(2020, 1, 8, 0, 0, 0), "g", "B"),
        ("w", 1, 18, 16, t(2020, 1, 9, 0, 0, 0), "h", None),
        ("w", 2, 20, None, t(2020, 1, 1, 0, 0, 0), "a", "X"),
        ("w", 2, 22, 20, t(2020, 1, 1, 0, 0, 5), "b", "Y"),
        ("w", 2, 21, 22, t(2020, 1, 1, 0, 0, 5), "c", "X"),
        ("v", 1, 10, None, t(2020, 1, 1, 0, 0, 0), "z", "B"),
    ]
    schema = ("wiki string, page_id bigint, revision_id bigint, revision_parent_id bigint, "
              "revision_timestamp timestamp, user_username string, text string")
    got = rows(build_identity_reverts(spark.createDataFrame(data, schema)).select(
        "wiki", "page_id", "revision_id", "reverted_to_revision_id"))

    want = []
    by_id = {(w, rid): txt for w, _, rid, _, _, _, txt in data}
    for w, pid, rid, parent, ts, _, txt in data:
        if txt is None or (w, parent) not in by_id or by_id[(w, parent)] in (None, txt):
            continue
        earlier = [(ts2, rid2) for w2, pid2, rid2, _, ts2, _, txt2 in data
                   if (w2, pid2, txt2) == (w, pid, txt) and (ts2, rid2) < (ts, rid)]
        if earlier:
            want.append((w, pid, rid, min(earlier)[1]))
    assert got == sorted(want, key=lambda r: tuple(str(x) for x in r))
    assert {r[2] for r in got} == {12, 16, 21}
    # The reference statement finds the same reverts on these rows.
    import duckdb
    import pandas as pd

    from medialoom.plans import reference_sql

    con = duckdb.connect()
    con.register("wiki_revisions", pd.DataFrame(data, columns=[
        "wiki", "page_id", "revision_id", "revision_parent_id", "revision_timestamp", "user_username", "text"]))
    sql_rows = sorted((r[0], r[1], r[2], r[5]) for r in con.execute(reference_sql("identity_reverts")).fetchall())
    assert sql_rows == sorted(want)
