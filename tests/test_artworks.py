import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from medialoom.plans.artworks import build_daily_artworks, build_latest_artwork_metadata

DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _ok_docs(spark, root, endpoints):
    """(row, parsed body) of ok responses, judged in plain Python."""
    log = spark.read.parquet(f"{root}/api_responses.parquet").filter(F.col("endpoint").isin(*endpoints))
    out = []
    for r in log.collect():
        if r["transport_error"] is not None or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict) and "Error" not in doc:
            out.append((r, doc))
    return out


def _latest(items):
    """Last record wins per key, by (fetched_at, response_id, position)."""
    best = {}
    for key, order, value in items:
        if key not in best or order > best[key][0]:
            best[key] = (order, value)
    return {k: v for k, (_, v) in best.items()}


def _wall(text):
    if not text:
        return None
    try:
        return dt.datetime.fromisoformat(text[:19])
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_artworks_match_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    docs = _ok_docs(spark, root, ["daily", "metadata"])
    listings, metas = [], []
    for r, doc in docs:
        order = (r["fetched_at"], r["response_id"])
        if r["endpoint"] == "daily" and DAY.match(r["scope"]):
            for pos, a in enumerate(doc.get("results") or []):
                if a and a.get("deviationid") is not None:
                    listings.append(((r["scope"], a["deviationid"]), (*order, pos), a))
        if r["endpoint"] == "metadata" and DAY.match(r["scope"]):
            for pos, m in enumerate(doc.get("metadata") or []):
                if m and m.get("deviationid") is not None:
                    metas.append(((r["scope"], m["deviationid"]), (*order, pos), m))
    lst, meta = _latest(listings), _latest(metas)
    want = {}
    for key in lst.keys() & meta.keys():
        a, m = lst[key], meta[key]
        tags = m.get("tags")
        want[(dt.date.fromisoformat(key[0]), key[1])] = (
            a.get("title"), (a.get("author") or {}).get("username"),
            _wall((a.get("daily_deviation") or {}).get("time")),
            m.get("description"), m.get("license"),
            None if tags is None else [t.get("tag_name") for t in tags],
        )
    got = {
        (r["featured_day"], r["deviationid"]): (
            r["title"], r["author_username"], r["daily_time"], r["description"], r["license"], r["tags"],
        )
        for r in build_daily_artworks(spark.read.parquet(f"{root}/api_responses.parquet")).collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_latest_metadata_matches_brute_force(spark, data_root):
    root = os.path.join(data_root, "odd")
    items = []
    for r, doc in _ok_docs(spark, root, ["metadata"]):
        for pos, m in enumerate(doc.get("metadata") or []):
            if m and m.get("deviationid") is not None:
                items.append((m["deviationid"], (r["fetched_at"], r["response_id"], pos), m))
    want = {k: (m.get("title"), m.get("license"), (m.get("stats") or {}).get("views")) for k, m in _latest(items).items()}
    got = {
        r["deviationid"]: (r["title"], r["license"], r["views"])
        for r in build_latest_artwork_metadata(spark.read.parquet(f"{root}/api_responses.parquet")).collect()
    }
    assert got == want
