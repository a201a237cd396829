import json
import os

import pytest

from medialoom.plans.engagement import build_artwork_engagement_growth, build_top_viewed_per_day


def _samples(spark, root):
    """(deviationid, order, views, favourites) of every ok metadata element with stats."""
    log = spark.read.parquet(f"{root}/api_responses.parquet")
    out = []
    for r in log.filter("endpoint = 'metadata'").collect():
        if r["transport_error"] is not None or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or "Error" in doc:
            continue
        for pos, m in enumerate(doc.get("metadata") or []):
            if m and m.get("deviationid") is not None and m.get("stats") is not None:
                s = m["stats"]
                out.append((m["deviationid"], (r["fetched_at"], r["response_id"], pos), s.get("views"), s.get("favourites")))
    return log, out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_viewed_per_day_brute_force(spark, data_root, folder):
    log, samples = _samples(spark, os.path.join(data_root, folder))
    latest = {}
    for k, order, views, _ in samples:
        if views is None:
            continue
        key = (order[0].date(), k)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, views)
    per_day = {}
    for (day, k), (_, v) in latest.items():
        per_day.setdefault(day, []).append((-v, k))
    want = sorted(
        (day, i + 1, k, -nv) for day, xs in per_day.items() for i, (nv, k) in enumerate(sorted(xs)[:10])
    )
    got = sorted(tuple(r) for r in build_top_viewed_per_day(log).select("day", "rank", "deviationid", "views").collect())
    assert got == want


def test_growth_brute_force(spark, data_root):
    log, samples = _samples(spark, os.path.join(data_root, "odd"))
    by_id = {}
    for k, order, views, favs in samples:
        by_id.setdefault(k, {})[order] = (views, favs)
    got = {r["deviationid"]: r for r in build_artwork_engagement_growth(log).collect()}
    assert got.keys() == by_id.keys()
    for k, pts in by_id.items():
        first, last = pts[min(pts)], pts[max(pts)]
        r = got[k]
        assert r["n_samples"] == len(pts)
        assert (r["first_views"], r["last_views"]) == (first[0], last[0])
        assert r["first_seen"] == min(pts)[0] and r["last_seen"] == max(pts)[0]
        gain = None if first[0] is None or last[0] is None else last[0] - first[0]
        assert r["views_gain"] == gain
