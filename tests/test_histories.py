"""Histories of catalogs, pages and views on made-up rows, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from medialoom.operators.json_fields import json_digests
from medialoom.plans import authorship, matching, redirects

REVISIONS = (
    "wiki string, page_id long, page_title string, revision_id long, revision_parent_id long, revision_timestamp timestamp,"
    " user_type string, user_username string, text string"
)


def at(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def response(k, run, endpoint, scope, when, body, seq=0, page=None, timerange=None, offset=None):
    body = body if body is None or isinstance(body, str) else json.dumps(body)
    return (k, run, endpoint, scope, seq, timerange, offset, page, when, None if body is not None else "timeout", body)


def revision(k, page, title, when, text, user="ann", wiki="enwiki", kind="registered"):
    return (wiki, page, title, k, None, when, kind, user, text)


def rows(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(map(repr, got)))
    return sorted(got, key=repr)


def test_digests_compare_values():
    same = ['{"data": {"a": [1, "\\u00e9", {"x": 1, "y": null}], "b": 100}}', ' {"data":{"b":1.00e2,"a":[1.0,"é",{"y":null,"x":10e-1}]}}']
    assert json_digests(same[0], "data") == json_digests(same[1], "data")
    different = ["1", "-1", "10", "0.1", '"1"', "true", "null", "[]", "{}", '{"n": "1e0"}', "[1]", "[1, 2]", "[2, 1]", '"a"', '"A"', "0",
                 "12345678901234567890123", "12345678901234567890124"]
    digests = {json_digests('{"data": {"v": %s}}' % v, "data")[0]["digest"] for v in different}
    assert len(digests) == len(different)
    assert json_digests('{"data": {"v": -0.0}}', "data") == json_digests('{"data": {"v": 0}}', "data")
    assert [json_digests(b, "data") for b in ('{"data": 5}', '{"data": []}', "{}", '{"data": {}}')] == [None, None, None, []]


def test_page_authorship(spark):
    revs = [revision(1, 1, "P", at(1), "one\n two\t\r\n\nOne"), revision(2, 1, "P", at(2), "vandal", "bob"), revision(3, 1, "P", at(3), None, "cy"),
            revision(5, 1, "P", at(4), "two\none\n🎬🎬\none", "dee", kind="anonymous"), revision(4, 1, "P", at(4), "🎬🎬", "cy"),
            revision(6, 2, "Q", at(1), " \n"), revision(7, 1, "R", at(1), "two", "eve", "itwiki"), revision(8, 3, "S", at(1), None)]
    assert rows(authorship.build_page_authorship(spark.createDataFrame(revs, REVISIONS))) == sorted([
        ("enwiki", 1, "registered", "ann", 3, 9, 9 / 11), ("enwiki", 1, "registered", "cy", 1, 2, 2 / 11), ("itwiki", 1, "registered", "eve", 1, 3, 1.0),
    ], key=repr)


def test_redirects_are_followed(spark):
    chain = [revision(100 + k, 100 + k, f"R{k}", at(1), f"#REDIRECT [[R{k + 1}]]") for k in range(9)]
    revs = chain + [
        revision(109, 109, "R9", at(1), "<!-- x --> \n#rinvia : [[target#part|here]]"),
        revision(1, 1, "Target", at(1), "[[#own]] [[r0]] [[_r5 ]] [[target]] [[loop A]] [[gone]] [[Nowhere]]"),
        revision(2, 2, "Loop A", at(1), "#REDIRECT [[Loop B]]"), revision(3, 3, "Loop B", at(1), "#redirect[[Loop A]]"),
        revision(4, 4, "Gone", at(1), "#REDIRECT [[Missing]]"), revision(5, 5, "Plain", at(1), "see #REDIRECT [[Target]]"),
        revision(6, 6, "Target", at(1), "#REDIRECT [[Plain]]"), revision(7, 7, "Into loop", at(1), "#WEITERLEITUNG [[Loop A]]"),
        revision(8, 8, "Reader", at(1), "[[Into loop]] [[plain]]"), revision(9, 9, "Empty", at(1), None),
    ]
    day = dt.date(2020, 5, 1)
    assert rows(redirects.build_resolved_link_graph(spark.createDataFrame(revs, REVISIONS))) == sorted([
        ("enwiki", day, 1, 1, 4, 2), ("enwiki", day, 5, 1, 1, 0), ("enwiki", day, 8, 5, 1, 0),
    ], key=repr)


def test_view_history(spark):
    views = [("f1", "2016-01", "en", "caf%C3%A9_x", 5, 2), ("f2", "2016-01", "en", "Café x", 1, 1), ("f2", "2016-01", "EN", "Café x", 1, 1)]
    counts = [("de", "2016-01", "g1", "en", "A", 9, 1)] + [(lang, "2010-01", "g1", "en", t, 2**62, 3) for lang in ("de", "it") for t in ("a", "A")]
    counts += [("it", "2010-01", "g2", "en", "b", 1, 1)]
    got = rows(matching.build_view_history(
        spark.createDataFrame(views, "source_file string, month string, project string, title string, views long, n long"),
        spark.createDataFrame(counts, "lang string, month string, file string, project string, title string, views long, n long"),
    ))
    assert got == sorted([
        ("2016-01", "en", "Café x", "pageviews", Decimal(11), 2, 5.5), ("2016-01", "EN", "Café x", "pageviews", Decimal(1), 1, 0.5),
        ("2010-01", "en", "A", "pagecounts", Decimal(6 * 2**62), 1, float(3 * 2**62)), ("2010-01", "en", "B", "pagecounts", Decimal(1), 1, 0.5),
    ], key=repr)
