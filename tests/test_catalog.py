import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from medialoom.plans.catalog import build_movie_catalog, build_movie_rejects, seed_ids

REQUIRED = ("artworks", "translations", "genres", "remoteids", "people", "url")


def _parse_day(s):
    """Date or date-time text as a timestamp; None when blank or invalid."""
    if s is None or not s.strip():
        return None
    try:
        return dt.datetime.fromisoformat(s.strip())
    except ValueError:
        return None


def _latest_ok_movies(spark, root):
    log = spark.read.parquet(f"{root}/api_responses.parquet").filter(F.col("endpoint") == "movie").collect()
    best = {}
    for r in log:
        try:
            mid = int(r["scope"])
        except ValueError:
            continue
        if r["transport_error"] is not None or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or "Error" in doc:
            continue
        order = (r["fetched_at"], r["response_id"])
        if mid not in best or order > best[mid][0]:
            best[mid] = (order, doc.get("data") or {})
    return {k: d for k, (_, d) in best.items()}


def _reason(d):
    if any(d.get(f) is None for f in REQUIRED):
        return "missing_field"
    if sum(1 for t in d["translations"] if t.get("is_primary")) > 1:
        return "two_primary"
    if sum(1 for x in d["remoteids"] if (x.get("id") or "").startswith("tt")) > 1:
        return "two_imdb"
    dates = d.get("release_dates") or []
    if not dates:
        return "no_release_date"
    firsts = [x.get("date") for x in dates if x.get("date") is not None]
    if not firsts or _parse_day(min(firsts)) is None:
        return "bad_release_date"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movies_and_rejects_match_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    log = spark.read.parquet(f"{root}/api_responses.parquet")
    seeds = spark.read.parquet(f"{root}/crawl_seeds.parquet")
    seeded = {r["id"] for r in seed_ids(seeds, "movies").collect()}
    docs = {k: d for k, d in _latest_ok_movies(spark, root).items() if k in seeded}
    want_rejects = {k: _reason(d) for k, d in docs.items() if _reason(d)}
    got_rejects = {r["id_tvdb"]: r["reason"] for r in build_movie_rejects(log, seeds).collect()}
    assert got_rejects == want_rejects
    want = {}
    for k, d in docs.items():
        if k in want_rejects:
            continue
        primary = [t for t in d["translations"] if t.get("is_primary")]
        imdb = [x["id"] for x in d["remoteids"] if (x.get("id") or "").startswith("tt")]
        arts = d["artworks"]
        people = d["people"] or {}
        want[k] = (
            primary[0].get("name") if primary else None,
            primary[0].get("language") if primary else None,
            imdb[0] if imdb else None,
            _parse_day(min(x["date"] for x in d["release_dates"] if x.get("date") is not None)),
            [g.get("name") for g in d["genres"]],
            len(arts), sum(1 for a in arts if a.get("artwork_type") == "Poster"),
            len(people.get("actors") or []),
        )
    got = {
        r["id_tvdb"]: (r["title"], r["language"], r["id_imdb"], r["release_date"], r["genres"], r["num_artworks"],
                       r["num_poster"], r["num_actors"])
        for r in build_movie_catalog(log, seeds).collect()
    }
    assert got == want


def test_seed_values_that_denote_integers(spark):
    from medialoom.plans.catalog import seed_id

    values = [" 300431", "300306.0", "300306.5", "n/a", "", None, "+7", "1e3", "12."]
    got = [r["id"] for r in spark.createDataFrame([(v,) for v in values], "seed_value string").select(
        seed_id().alias("id")).collect()]
    assert got == [300431, 300306, None, None, None, None, 7, None, 12]
