import datetime as dt
import random

import numpy as np

from medialoom.plans.models import (
    artwork_tags,
    build_mature_flag_classifier,
    build_tag_topic_clusters,
    build_views_forecast,
)


def test_forecast_matches_least_squares(spark):
    d0 = dt.date(2020, 3, 1)
    pts = {
        "A": [(0, 100), (1, 130), (3, 170), (3, 160)],  # two samples on one day: the higher counts
        "B": [(5, 40)],  # one point: flat
        "C": [(0, 500), (2, 400)],  # a drop is never forecast below the last value
    }
    series = spark.createDataFrame(
        [(k, d0 + dt.timedelta(days=t), v) for k, xs in pts.items() for t, v in xs] + [("A", d0, None)],
        "deviationid string, obs_day date, views bigint",
    )
    tracked = spark.createDataFrame([("A",), ("B",), ("C",), ("C",), (None,)], "ids string")
    got = {(r["deviationid"], r["forecast_day"]): r for r in build_views_forecast(series, tracked, 3).collect()}
    assert len(got) == 9
    for k, xs in pts.items():
        best = {}
        for t, v in xs:
            best[t] = max(best.get(t, v), v)
        t = np.array(sorted(best), dtype=float)
        v = np.array([best[x] for x in sorted(best)], dtype=float)
        slope, icpt = np.polyfit(t, v, 1) if len(t) > 1 else (0.0, v[0])
        last_t = int(t[-1])
        for h in (1, 2, 3):
            day = d0 + dt.timedelta(days=last_t + h)
            want = max(icpt + slope * (last_t + h), v[-1])
            assert abs(got[(k, day)]["views_forecast"] - want) < 1e-6, (k, h)
            assert got[(k, day)]["n_points"] == len(t)


def test_tags_are_trimmed_lowercased_and_distinct(spark):
    meta = spark.createDataFrame(
        [("A", [" Cat", "cat", "DOG "]), ("B", None), ("C", ["", " ", None, "Ünïcode "])],
        "deviationid string, tags array<string>",
    )
    assert sorted(tuple(r) for r in artwork_tags(meta).collect()) == [("A", "cat"), ("A", "dog"), ("C", "ünïcode")]


def test_tags_used_together_share_a_topic(spark):
    pairs = []
    for i in range(30):
        pairs += [(f"a{i}", "cat"), (f"a{i}", "kitten"), (f"a{i}", "whiskers")]
        pairs += [(f"b{i}", "car"), (f"b{i}", "engine")]
    pairs += [("b0", "road"), ("b1", "road"), ("x", "lonely")]
    got = {r["tag"]: r for r in build_tag_topic_clusters(spark.createDataFrame(pairs, "deviationid string, tag string")).collect()}
    assert got["cat"]["topic"] == got["kitten"]["topic"] == got["whiskers"]["topic"]
    assert got["car"]["topic"] == got["engine"]["topic"] == got["road"]["topic"]
    assert got["cat"]["topic"] != got["car"]["topic"]
    assert got["lonely"]["topic"] == "lonely" and got["lonely"]["topic_tags"] == 1
    assert got["cat"]["topic_tags"] == 3 and got["road"]["artworks"] == 2


def test_classifier_beats_the_majority_on_held_out_rows(spark):
    rnd = random.Random(7)
    safe = ["landscape", "flower", "sunset", "river", "portrait", "city", "bird"]
    mature = ["nude", "gore", "explicit", "blood", "adult"]
    rows = []
    for i in range(600):
        m = rnd.random() < 0.3
        words = rnd.sample(safe, 3) + (rnd.sample(mature, 2) if m else [])
        rows.append((f"id{i}", " ".join(words), m))
    rows += [("u1", "sunset river", None), ("u2", "", None)]
    data = spark.createDataFrame(rows, "deviationid string, text string, is_mature boolean")
    out = build_mature_flag_classifier(data, num_features=1 << 10).collect()
    test = [r for r in out if r["split"] == "test"]
    assert len(test) > 50
    acc = sum(r["prediction"] == r["is_mature"] for r in test) / len(test)
    majority = max(sum(r["is_mature"] for r in test), sum(not r["is_mature"] for r in test)) / len(test)
    assert acc > majority and acc > 0.95
    assert {r["split"] for r in out if r["deviationid"].startswith("u")} == {"unlabelled"}
    assert all(0.0 <= r["probability"] <= 1.0 for r in out)
