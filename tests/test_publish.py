"""Publishing jobs: stored layouts read back equal to the job results, and
each job's rerun rule holds."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from medialoom.lake import read_table, responses
from medialoom.plans.artworks import build_daily_artworks, build_daily_id_lists, build_refresh_stats
from medialoom.plans.catalog import build_movie_catalog
from medialoom.plans.links import build_link_extraction_stats, build_raw_link_history, revisions
from medialoom.plans.publish import (
    store_daily,
    store_link_history,
    store_movies,
    store_refresh_stats,
    store_tsv_snapshots,
)
from medialoom.sources.text_tables import tsv_long_form


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_rerun_replaces_only_its_days_and_marks_empty_days(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    log = responses(spark, root)
    out = f"{scratch}/daily"
    store_daily(log, out)
    want = build_daily_artworks(log)
    stored = spark.read.parquet(f"{out}/artworks").select(*want.columns)
    assert _same(stored, want)

    days = sorted(r[0] for r in want.select("featured_day").distinct().collect())
    d0 = days[0]
    # Rerun for the first day only, with that day's metadata gone: the day
    # becomes an empty partition and every other day stays as stored.
    no_meta = log.filter(~((F.col("endpoint") == "metadata") & (F.col("scope") == str(d0))))
    empty = store_daily(no_meta, out, start=d0, end=d0)
    assert empty == [d0]
    stored = spark.read.parquet(f"{out}/artworks").select(*want.columns)
    assert stored.filter(F.col("featured_day") == d0).count() == 0
    assert _same(stored, want.filter(F.col("featured_day") != d0))

    # A covered day without any listing is present as an empty typed partition.
    before = d0 - dt.timedelta(days=1)
    assert store_daily(log, out, start=before, end=before) == [before]
    folder = f"{out}/artworks/year={before:%Y}/month={before:%m}/day={before:%d}"
    part = spark.read.parquet(folder)
    assert part.count() == 0
    assert "deviationid" in part.columns and "featured_day" in part.columns
    ids = spark.read.option("header", "true").csv(f"{out}/ids")
    want_ids = build_daily_id_lists(log).select(F.col("list_date").cast("string"), "source_list", "ids")
    assert _same(ids.select(F.col("list_date").cast("string"), "source_list", "ids"), want_ids)
    assert glob.glob(f"{out}/raw/endpoint=daily/*/*.gz")


def test_tsv_drops_are_skipped_when_stored_and_failed_sources_abort(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    tsv = read_table(spark, root, "tsv_lines")
    heads = read_table(spark, root, "remote_heads")
    out = f"{scratch}/tsv"
    assert store_tsv_snapshots(tsv, heads, out) == []
    want = tsv_long_form(tsv.filter(F.col("dataset") == "title.ratings")).drop("dataset")
    stored = spark.read.parquet(f"{out}/title.ratings")
    assert _same(stored.select(*want.columns), want)
    store_tsv_snapshots(tsv, heads, out)
    assert spark.read.parquet(f"{out}/title.ratings").count() == want.count()

    failed = heads.withColumn(
        "http_status",
        F.when(F.col("dest").endswith("name.basics.tsv.gz"), F.lit(404)).otherwise(F.col("http_status")),
    )
    out2 = f"{scratch}/tsv2"
    assert store_tsv_snapshots(tsv, failed, out2) == ["name.basics"]
    assert not os.path.exists(f"{out2}/name.basics")
    assert os.path.exists(f"{out2}/title.basics")


def test_refresh_rerun_replaces_the_whole_date(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    tracked = read_table(spark, root, "tracked_ids")
    log = responses(spark, root)
    out = f"{scratch}/refresh"
    dates = store_refresh_stats(tracked, log, out)
    want = build_refresh_stats(tracked, log)
    stored = spark.read.parquet(f"{out}/refresh").select(*want.columns)
    assert _same(stored, want)
    assert dates
    # Rerun with one list only: the dates it writes hold that list alone,
    # the dates it does not write keep every list.
    lists = sorted(r[0] for r in want.select("source_list").distinct().collect())
    rewritten = store_refresh_stats(tracked.filter(F.col("source_list") == lists[0]), log, out)
    day = F.to_date("stats_time")
    expected = want.filter(~day.isin(*rewritten) | (F.col("source_list") == lists[0]))
    again = spark.read.parquet(f"{out}/refresh").select(*want.columns)
    assert _same(again, expected)


def test_movie_files_hold_at_most_the_chunk_size(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    log = responses(spark, root)
    seeds = read_table(spark, root, "crawl_seeds")
    out = f"{scratch}/movies"
    store_movies(log, seeds, out, max_rows=3)
    files = glob.glob(f"{out}/movies/*/*.parquet")
    counts = [spark.read.parquet(f).count() for f in files]
    assert counts and max(counts) <= 3
    assert sum(counts) == build_movie_catalog(log, seeds).count()
    assert os.path.exists(f"{out}/movie_rejects")


def test_link_statistics_describe_the_written_link_files(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    revs = revisions(spark, root)
    out = f"{scratch}/links"
    store_link_history(revs, out)
    stats = spark.read.parquet(f"{out}/stats")
    assert _same(stats, build_link_extraction_stats(revs))
    written = spark.read.option("header", "true").option("escape", '"').csv(f"{out}/links")
    assert written.count() == build_raw_link_history(revs).count()


def test_every_other_publish_job_writes_its_layout(spark, data_root, scratch):
    from medialoom.plans import publish
    from medialoom.plans.artworks import build_popular_artworks

    root = os.path.join(data_root, "sf0.001")
    out = f"{scratch}/all"
    publish.publish_popular(spark, root, f"{out}/popular")
    want = build_popular_artworks(responses(spark, root))
    stored = spark.read.parquet(f"{out}/popular/artworks").select(*want.columns)
    assert _same(stored, want)
    assert glob.glob(f"{out}/popular/raw/timerange=*/run_day=*/category_slug=*/page=*/*.gz")

    publish.publish_series(spark, root, f"{out}/series")
    publish.publish_pageviews(spark, root, f"{out}/pageviews")
    publish.publish_raw_archive(spark, root, f"{out}/raw")
    publish.publish_link_snapshots(spark, root, f"{out}/snapshots")
    publish.publish_stats_timeseries(spark, root, f"{out}/series_ts")
    for folder in ("series/series", "series/series_rejects", "series/episodes", "pageviews/pageviews",
                   "pageviews/rejected", "pageviews/to_copy", "raw", "snapshots/snapshots",
                   "snapshots/snapshot_stats", "series_ts/series"):
        assert os.path.exists(f"{out}/{folder}"), folder


def test_command_line_runs_a_job(spark, data_root, scratch):
    from medialoom.__main__ import main

    root = os.path.join(data_root, "sf0.001")
    assert main(["tsv", "--root", root, "--out", f"{scratch}/cli"]) == 0
    assert os.path.exists(f"{scratch}/cli/title.ratings")
