import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from medialoom.operators.html import drop_navigation, extract_hrefs
from medialoom.plans import archives
from medialoom.plans.archives import build_pageview_copy_plan, expand_byte_ranges
from medialoom.sources.text_tables import parse_part_index, parse_traffic_lines, tsv_long_form

from result_rows import rows


def test_hrefs_in_document_order(spark):
    # A made-up directory listing with the usual oddities.
    html = (
        '<a href="?C=N;O=D">Name</a><A HREF=\'/parent/\'>up</A>'
        "<!-- <a href='fake.gz'> --><script>var a='<a href=\"fake2.gz\">';</script>"
        '<a name="x">no href</a><a class="c" href=file-1.gz>1</a> <a href="a&amp;b.gz">2</a>'
        '<a href="file-1.gz">again</a>'
    )
    df = spark.createDataFrame([("src", "2020-01", html)], "source string, month string, html string")
    links = extract_hrefs(df, ["source", "month"])
    assert [r["href"] for r in links.orderBy("pos").collect()] == [
        "?C=N;O=D", "/parent/", "file-1.gz", "a&b.gz", "file-1.gz",
    ]
    kept = drop_navigation(links).orderBy("pos").collect()
    assert [(r["pos"], r["href"]) for r in kept] == [(2, "file-1.gz"), (3, "a&b.gz"), (4, "file-1.gz")]


def test_part_index_fields(spark):
    lines = ["a.gz en", "b.gz\ten.b", "  c.gz   de  ", "d.gz", "e.gz it extra", 'f.gz "en']
    df = spark.createDataFrame([("2010-01", i, l) for i, l in enumerate(lines)], "month string, line_no long, line string")
    got = [(r["line_no"], r["file"], r["lang"]) for r in parse_part_index(df).orderBy("line_no").collect()]
    assert got == [(0, "a.gz", "en"), (1, "b.gz", "en.b"), (2, "c.gz", "de"), (3, "d.gz", None), (5, "f.gz", '"en')]


def test_traffic_lines(spark):
    f = "dump/pageviews/2019/2019-03/pageviews-20190316-130000.gz"
    lines = ["en Main_Page 12 0", "en Bad x 0", "en Too many 1 2", "de %22Q 3 4", "fr Neg -1 0", "it Short 5"]
    df = spark.createDataFrame([(f, l) for l in lines], "source_file string, line string")
    got = [(r["project"], r["title"], r["views"], r["reason"]) for r in parse_traffic_lines(df).collect()]
    assert got == [
        ("en", "Main_Page", 12, None), ("en", "Bad", None, "bad_views"), ("en", "Too", None, "field_count"),
        ("de", "%22Q", 3, None), ("fr", "Neg", None, "bad_views"), ("it", "Short", 5, "field_count"),
    ]
    r = parse_traffic_lines(df).first()
    assert (r["month"], r["hour"]) == ("2019-03", dt.datetime(2019, 3, 16, 13))


def test_tsv_long_form(spark):
    d1, d2 = dt.date(2020, 3, 1), dt.date(2020, 3, 15)
    data = [
        ("t", d1, 0, "id\tname\tvotes"), ("t", d1, 1, 'x1\t"Quoted"\t12'), ("t", d1, 2, "x2\t\\N"),
        ("t", d2, 1, "x3\tn\t1.5\textra"), ("t", d2, 2, "x4\tm\tn/a"),
    ]
    df = spark.createDataFrame(data, "dataset string, drop_date date, line_no long, line string")
    got = rows(tsv_long_form(df).select("drop_date", "line_no", "field", "value", "num_value"))
    want = [
        (d1, 1, "id", "x1", None), (d1, 1, "name", '"Quoted"', None), (d1, 1, "votes", "12", 12.0),
        (d1, 2, "id", "x2", None), (d1, 2, "name", None, None), (d1, 2, "votes", None, None),
        (d2, 1, "id", "x3", None), (d2, 1, "name", "n", None), (d2, 1, "votes", "1.5", 1.5),
        (d2, 2, "id", "x4", None), (d2, 2, "name", "m", None), (d2, 2, "votes", "n/a", None),
    ]
    assert got == sorted(want, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_copy_plan_states(spark):
    heads = spark.createDataFrame(
        [("u1", "dump/pageviews/a", 200, 10), ("u2", "dump/pageviews/b", 200, 10),
         ("u3", "dump/pageviews/c", 200, 10), ("u4", "dump/pageviews/d", 404, None), ("u5", "other/e", 200, 1)],
        "url string, dest string, http_status int, size long",
    )
    stored = spark.createDataFrame([("dump/pageviews/b", 10), ("dump/pageviews/c", 7)], "dest string, size long")
    got = rows(build_pageview_copy_plan(heads, stored).select("url", "state"))
    assert got == [("u1", "missing"), ("u3", "incomplete")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 10_000)), min_size=1, max_size=5), st.integers(1, 3000))
def test_byte_ranges_tile_each_file(spark, sizes, chunk):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "f int, size long")
    got = expand_byte_ranges(df, chunk).collect()
    for i, s in enumerate(sizes):
        blocks = sorted((r["block_id"], r["offset"], r["length"]) for r in got if r["f"] == i)
        if not s:
            assert blocks == []
            continue
        assert [b[0] for b in blocks] == list(range(len(blocks)))
        assert blocks[0][1] == 0 and sum(b[2] for b in blocks) == s
        assert all(b[2] == chunk for b in blocks[:-1]) and 0 < blocks[-1][2] <= chunk
        assert all(blocks[k][1] + blocks[k][2] == blocks[k + 1][1] for k in range(len(blocks) - 1))


def test_pagecounts_of_chosen_parts(spark, scratch):
    import gzip
    import os

    # Made-up part choices and hourly pagecount files.
    name = "pagecounts-20080501-000000.gz"
    parts = spark.createDataFrame(
        [("2008-05", "en", name), ("2008-05", "it", name), ("2008-05", "en", "pagecounts-extra.gz"), ("2008-06", "en", name)],
        "month string, lang string, file string",
    )
    files = {
        f"en/2008-05/{name}": ["en Main_Page 42 5000", "en Main_Page 42 5000", "en Bad_Line x 1", "en Extra 1 2 3", "en  Gap 1 2",
                               "de %41+b 007 9223372036854775807", "en Big 1 9223372036854775808", "en Minus -1 2", 'en "Quote 1 2'],
        f"it/2008-05/{name}": ["en Main_Page 42 5000"],
        f"de/2008-05/{name}": ["de Seite 9 90"],  # landed but not chosen
        "en/2008-05/pagecounts-extra.gz": ["en - 1 1"],
    }
    for rel, lines in files.items():
        path = f"{scratch}/pagecounts-raw-sorted/{rel}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt") as h:
            h.write("\n".join(lines) + "\n")
    landed = archives.landed_pagecount_lines(spark, scratch)
    hour = dt.datetime(2008, 5, 1)
    assert {tuple(r) for r in archives.build_pagecount_ingest(landed, parts).collect()} == {
        ("en", "2008-05", name, hour, "en", "Main_Page", 42, 5000, 2),
        ("en", "2008-05", name, hour, "de", "%41+b", 7, 2**63 - 1, 1),
        ("en", "2008-05", name, hour, "en", '"Quote', 1, 2, 1),
        ("it", "2008-05", name, hour, "en", "Main_Page", 42, 5000, 1),
        ("en", "2008-05", "pagecounts-extra.gz", None, "en", "-", 1, 1, 1),
    }
    rejected = {(r.line, r.reason) for r in archives.build_pagecount_rejects(landed, parts).collect()}
    assert rejected == {("en Bad_Line x 1", "bad_views"), ("en Extra 1 2 3", "field_count"), ("en  Gap 1 2", "field_count"),
                        ("en Big 1 9223372036854775808", "bad_bytes"), ("en Minus -1 2", "bad_views")}
    assert [tuple(r)[:3] for r in archives.build_pagecount_missing(landed, parts).collect()] == [("en", "2008-06", name)]
