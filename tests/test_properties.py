"""Properties that hold for any input: request batches cover each id once,
the older positional join never invents a match, results do not depend on how
the input is partitioned, and plans keep Python out and push filters into the
Parquet scans."""

import datetime as dt
import inspect
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medialoom.lake import responses
from medialoom.plans.artworks import (
    build_daily_artworks,
    build_daily_id_lists,
    build_metadata_batches,
    build_positional_metadata_join,
    metadata_elements,
)
from medialoom.plans.links import build_raw_link_history, build_revisions_as_of, revisions


def _same(a, b):
    """Equal as multisets of rows (collected: the inputs here are small)."""
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


ID = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a ", "c1", "c10", "c2", "é", "z"]), st.text(max_size=3))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), ID), max_size=40))
def test_batches_cover_each_id_once(spark, rows):
    day = dt.date(2020, 5, 1)
    data = [(day, f"list{n}", i) for n, i in rows]
    df = spark.createDataFrame(data, "list_date date, source_list string, ids string")
    got = sorted(tuple(r) for r in build_metadata_batches(df).collect())
    by_list = {}
    for _, lst, batch, label, ids in got:
        by_list.setdefault(lst, []).append((batch, label, ids))
    want_lists = {f"list{n}" for n, i in rows if i is not None}
    assert set(by_list) == want_lists
    for lst, batches in by_list.items():
        want = sorted({i for n, i in rows if f"list{n}" == lst and i is not None}, key=lambda s: s.encode())
        assert [i for _, _, ids in batches for i in ids] == want
        for k, (batch, label, ids) in enumerate(batches):
            assert batch == k
            assert len(ids) == 10 or k == len(batches) - 1
            assert label == f"{10 * k + 1}-{10 * k + len(ids)}"


def test_positional_join_only_keeps_true_matches(spark, data_root):
    for folder in ("sf0.01", "odd"):
        log = responses(spark, os.path.join(data_root, folder))
        listed = build_daily_id_lists(log).select(F.col("list_date").cast("string").alias("scope"),
                                                  F.col("ids").alias("deviationid"))
        meta = metadata_elements(log).select("scope", "deviationid")
        pairs = build_positional_metadata_join(log).select("scope", "deviationid")
        matches = {tuple(r) for r in listed.join(meta, ["scope", "deviationid"]).collect()}
        assert {tuple(r) for r in pairs.collect()} <= matches


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
# Iterative jobs run their iterations while the plan is built; the graph jobs
# solve graphs under a size bound in one pandas task by design.
ITERATIVE = {"link_pagerank", "link_components", "tag_topic_clusters"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
