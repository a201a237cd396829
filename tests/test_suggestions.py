"""Suggested links on made-up pages, with results worked out by hand, and against a plain search."""

import datetime as dt
import os
import re

from medialoom.plans import links, suggestions

SCHEMA = "wiki string, page_id long, page_title string, revision_id long, revision_parent_id long, revision_timestamp timestamp, text string"


def test_titles_named_but_not_linked(spark):
    texts = [
        ("enwiki", 1, "Old_town", "An OLD -- town; old, old town! <!-- Blue sea --> Old [[River]] town. Rivers river"),
        ("enwiki", 2, "River", "The old<br>town by the old\ntown. == Blue == sea {{blue sea}} été 12"),
        ("enwiki", 3, "Blue sea", "[[old town|the old town]] old town [[unclosed river"),
        ("enwiki", 4, "Blue Sea", None), ("enwiki", 5, "Été", "River [[a\nriver]]"), ("enwiki", 6, "!?", "!? old_town"), ("itwiki", 7, "Town", "river town"),
        ("itwiki", 8, "Old", "town, Town [[#Town]]"), ("enwiki", 9, "River", "x"),
    ]
    rows = [(w, p, t, p, None, dt.datetime(2019, 1, 1), text) for w, p, t, text in texts]
    rows.append(("enwiki", 9, "Later", 99, None, dt.datetime(2020, 6, 1), "old town"))
    got = sorted(tuple(r) for r in suggestions.build_missing_link_suggestions(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == sorted([
        ("enwiki", 2, "Old town", 1), ("enwiki", 2, "Blue sea", 2), ("enwiki", 2, "Blue Sea", 2), ("enwiki", 2, "Été", 1),
        ("enwiki", 3, "River", 1), ("enwiki", 5, "River", 2), ("enwiki", 6, "Old town", 1), ("itwiki", 8, "Town", 2),
    ])


def test_equals_a_plain_search(spark, data_root):
    revs = links.revisions(spark, os.path.join(data_root, "sf0.001"))
    got = {tuple(r) for r in suggestions.build_missing_link_suggestions(revs).collect()}
    pages = [r for r in links.build_revisions_as_of(revs, 2020, 2020).collect()]
    texts = {r.revision_id: r.text for r in revs.select("revision_id", "text").collect()}

    def form(title):
        title = re.sub(r"\s+", " ", title.replace("_", " ")).strip(" ")
        return title[:1].upper() + title[1:]

    def words(text):
        return re.findall(r"[^\W_]+", text.lower())

    link = re.compile(r"\[\[([^\[\]|#{}<>\n]*)(?:#[^\[\]|\n]*)?(?:\|[^\[\]]*)?\]\]")
    want = set()
    for page in pages:
        text = re.sub(r"(?s)<!--.*?-->", "", texts[page.revision_id] or "")
        left_out = {form(page.page_title)} | {form(t) for t in link.findall(text)}
        parts = [words(part) for part in link.sub("\0", text).split("\0")]
        for title in {form(p.page_title) for p in pages if p.wiki == page.wiki} - left_out:
            key = words(title)
            n = sum(part[i : i + len(key)] == key for part in parts for i in range(len(part) - len(key) + 1)) if key else 0
            if n:
                want.add((page.wiki, page.page_id, title, n))
    assert want and got == want


def test_older_revisions_are_sorted_out_once(spark, data_root):
    # Current revisions are found once and stored; the rest of the plan only reads them.
    found = suggestions.build_missing_link_suggestions(links.revisions(spark, os.path.join(data_root, "sf0.001")))
    assert "max_by" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_odd_revisions(spark):
    at = dt.datetime(2019, 1, 1)
    rows = [
        ("enwiki", 1, "Old town", 1, None, at, "river"), ("enwiki", 1, "Old town", 1, None, at, "river"), ("enwiki", 2, "River", 2, None, at, "old town"),
        (None, 3, "Sea", 3, None, at, "river sea"), ("enwiki", None, "Hill", 4, None, at, "river"), ("enwiki", 5, None, 5, None, at, "hill, river"),
        ("enwiki", 6, "Lake", None, None, at, "river"), ("enwiki", 7, "Wood", 7, None, None, "river"), ("enwiki", 8, "Pond", 8, None, at, ""),
    ]
    found = suggestions.build_missing_link_suggestions(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, "River", 2), (2, "Old town", 1), (5, "River", 1), (7, "River", 1)]
    assert suggestions.build_missing_link_suggestions(spark.createDataFrame([], SCHEMA)).isEmpty()
