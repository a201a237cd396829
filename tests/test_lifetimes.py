"""Link lifetimes on made-up page histories."""

import datetime as dt
import os

import pytest

from medialoom.plans import lifetimes, links

SCHEMA = "wiki string, page_id long, page_title string, revision_id long, revision_timestamp timestamp, text string"


def day(n):
    return dt.datetime(2020, 1, n)


def history(page, texts, first=1, wiki="enwiki"):
    return [(wiki, page, f"Page {page}", first + k, day(1 + k), text) for k, text in enumerate(texts)]


def test_periods_of_links(spark):
    rows = history(1, ["[[a]] [[B]]", "[[A|x]] [[A#y]]", None, "[[b]] [[A ]]", "[[b]]", "", "[[a]]"], first=10)
    rows += history(1, ["[[a]]"], first=50, wiki="itwiki") + history(2, [None, "no links"], first=60)
    rows += [("enwiki", 3, "Page 3", 72, day(1), "[[z]]"), ("enwiki", 3, "Page 3", 71, day(1), "[[#top]]"), ("enwiki", 3, "Page 3", 73, day(1), "[[z]]")]
    got = {tuple(r) for r in lifetimes.build_link_lifetimes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("enwiki", 1, "A", 10, day(1), 14, day(5), 3),
        ("enwiki", 1, "A", 16, day(7), None, None, 1),
        ("enwiki", 1, "B", 10, day(1), 11, day(2), 1),
        ("enwiki", 1, "B", 13, day(4), 15, day(6), 2),
        ("itwiki", 1, "A", 50, day(1), None, None, 1),
        ("enwiki", 3, "Page 3", 71, day(1), 72, day(1), 1),
        ("enwiki", 3, "Z", 72, day(1), None, None, 2),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_cover_every_link(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    revs = links.revisions(spark, root)
    history, kept = {}, {}
    for r in revs.filter("text is not null").select("wiki", "page_id", "revision_timestamp", "revision_id").collect():
        history.setdefault(r[:2], []).append(r[2:])
    for r in links.build_link_target_titles(links.build_raw_link_history(revs).withColumnRenamed("wiki", "w").selectExpr("concat_ws('\u0001', w, page_id, revision_id) wiki", "link")).collect():
        wiki, page, revision = r.wiki.split("\u0001")
        kept.setdefault((wiki, int(page), r.title), set()).add(int(revision))
    want = set()
    for (wiki, page, target), held in kept.items():
        order = [*sorted(history[wiki, page]), (None, None)]
        run = []
        for at, revision in order:
            if revision in held:
                run.append((revision, at))
            elif run:
                want.add((wiki, page, target, *run[0], revision, at, len(run)))
                run = []
    assert {tuple(r) for r in lifetimes.link_lifetimes(spark, root).collect()} == want
