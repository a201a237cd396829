"""Publishing: each job run end to end into its stored layout.

A ``store_*`` function takes the raw tables as DataFrames and writes a job's
tables under ``out`` the way their readers expect, with that job's rerun
rule: dated outputs replace only the dates a run covers, TSV drops already
stored are skipped, and statistics are written only after the files they
describe.  The ``publish_*`` function beside it reads the raw tables from
``root/<table>.parquet``.  Spark's output committer makes every write all or
nothing, so a failed run leaves the previous output in place.

The only values brought to the driver are bounded by the calendar or by the
number of datasets (days without rows, run dates, dataset names), never by
the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import category_slug, zero_pad
from ..functions.time import day_spine
from ..lake import read_table, responses
from ..operators.paging import KEPT_LABELS, MAX_OFFSET, label_popular_attempts
from ..sinks.writers import (
    date_parts,
    write_chunked,
    write_features_and_stats,
    write_id_list,
    write_idempotent,
    write_partitioned,
    write_raw_json,
)
from ..sources.text_tables import tsv_long_form
from . import archives, artworks, catalog, engagement, links
from .responses import build_raw_response_archive
from .snapshot_files import store_link_snapshot_files

DAY_PARTS = ("year", "month", "day")


def _run_days(log: DataFrame) -> DataFrame:
    """(run_id, run_day): the UTC day of each run's first fetch."""
    return artworks.run_times(log).select("run_id", F.to_date("run_ts").alias("run_day"))


def _archive(log: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Ok responses of ``endpoints`` with their raw body, key and run day."""
    raw = build_raw_response_archive(log.filter(F.col("endpoint").isin(*endpoints)))
    return raw.join(log.select("response_id", "run_id").dropDuplicates(["response_id"]), "response_id").join(
        _run_days(log), "run_id"
    )


def _empty_day_partitions(df: DataFrame, days: DataFrame, day: str, root: str) -> list:
    """Write an empty typed partition for every day of ``days`` without rows.

    Readers then see the day as present and empty rather than missing.  The
    days come from a date range, so the list is as long as the range.
    """
    spark = df.sparkSession
    data_cols = [f for f in df.schema.fields if f.name not in DAY_PARTS]
    empty = days.join(df.select(day).distinct(), day, "left_anti").orderBy(day).collect()
    for r in empty:
        d = r[day]
        folder = f"{root.rstrip('/')}/year={d:%Y}/month={d:%m}/day={d:%d}"
        spark.createDataFrame([], StructType(data_cols)).write.mode("overwrite").parquet(folder)
    return [r[day] for r in empty]


# ---------------------------------------------------------------------------
# Daily picks

def store_daily(log: DataFrame, out: str, start=None, end=None) -> list:
    """Daily artworks by featured year/month/day, id lists by day, counter
    samples by run day and the raw daily listings by day.

    ``start`` and ``end`` (dates, inclusive) limit the run to those featured
    days; a rerun replaces exactly the days it covers and leaves the others.
    Counter samples are stored by run day, and a run may cover several featured
    days, so every run day it touches is rebuilt from the whole log.
    A covered day without artworks gets an empty typed partition.  Returns
    those empty days.
    """
    scope_day = F.col("scope").try_cast("date")
    whole = log
    if start is not None or end is not None:
        keep = F.lit(True)
        if start is not None:
            keep = keep & (scope_day >= F.lit(start).cast("date"))
        if end is not None:
            keep = keep & (scope_day <= F.lit(end).cast("date"))
        daily_scoped = F.col("endpoint").isin("daily", "metadata") & scope_day.isNotNull()
        log = log.filter(~daily_scoped | keep)
    days = log.filter((F.col("endpoint") == "daily") & scope_day.isNotNull()).agg(
        F.min(scope_day).alias("a"), F.max(scope_day).alias("b")
    )
    if start is not None and end is not None:
        days = days.select(F.lit(start).cast("date").alias("a"), F.lit(end).cast("date").alias("b"))
    spine = days.select(F.explode(day_spine("a", "b")).alias("featured_day"))

    arts = date_parts(artworks.build_daily_artworks(log), "featured_day")
    write_partitioned(arts, f"{out}/artworks", DAY_PARTS)
    empty = _empty_day_partitions(arts, spine, "featured_day", f"{out}/artworks")

    write_id_list(artworks.build_daily_id_lists(log), f"{out}/ids")
    touched = log.filter(F.col("endpoint").isin("daily", "metadata") & scope_day.isNotNull()).select("run_id").distinct()
    samples = artworks.build_daily_stats_samples(whole).select(
        "*", F.to_date("stats_time").alias("run_day"), F.lit("daily").alias("source_list")
    ).join(_run_days(whole).join(touched, "run_id").select("run_day").distinct(), "run_day", "left_semi")
    write_partitioned(samples, f"{out}/stats", ("run_day", "source_list"))
    write_raw_json(_archive(whole, ["daily"]).join(_archive(log, ["daily"]).select("archive_day").distinct(), "archive_day", "left_semi"),
                   f"{out}/raw", ("endpoint", "archive_day"))
    return empty


def publish_daily(spark: SparkSession, root: str, out: str, start=None, end=None) -> list:
    return store_daily(responses(spark, root), out, start, end)


# ---------------------------------------------------------------------------
# Popular categories

def store_popular(log: DataFrame, out: str, timeranges=artworks.TIMERANGES) -> None:
    """Popular artworks by time range, run year/month/day and category slug,
    and the accepted raw pages keyed by their sequence number.

    An unknown time range is rejected before any work.  A rerun replaces the
    category partitions it writes and leaves the others.
    """
    timeranges = artworks.validate_timeranges(timeranges)
    arts = artworks.build_popular_artworks(log, timeranges)
    arts = date_parts(arts.withColumn("run_day", F.to_date("popular_time")), "run_day").withColumn(
        "category_slug", category_slug("popular_category")
    )
    write_partitioned(arts.drop("run_day"), f"{out}/artworks", ("timerange", *DAY_PARTS, "category_slug"))

    pages = label_popular_attempts(log.filter(F.col("timerange").isin(*timeranges))).filter(
        F.col("label").isin(*KEPT_LABELS) & (F.col("offset") < MAX_OFFSET)
    ).select("response_id")
    raw = _archive(log, ["popular"]).join(pages, "response_id", "left_semi").join(
        log.select("response_id", "timerange", "seq", "scope").dropDuplicates(["response_id"]), "response_id"
    )
    raw = raw.select(
        "timerange", "run_day", category_slug("scope").alias("category_slug"), zero_pad("seq").alias("page"), "body"
    )
    write_raw_json(raw, f"{out}/raw", ("timerange", "run_day", "category_slug", "page"))


def publish_popular(spark: SparkSession, root: str, out: str, timeranges=artworks.TIMERANGES) -> None:
    store_popular(responses(spark, root), out, timeranges)


# ---------------------------------------------------------------------------
# Counter refreshes and the engagement series

def store_refresh_stats(tracked: DataFrame, log: DataFrame, out: str) -> list:
    """New counter samples under ``run_date=``, partitioned by list.

    A rerun for a date replaces that date's whole output (lists included that
    the rerun no longer has); other dates are left alone.  Returns the dates
    written, one per stats run.
    """
    df = artworks.build_refresh_stats(tracked, log).select("*", F.to_date("stats_time").alias("run_date"))
    dates = [r["run_date"] for r in df.select("run_date").distinct().orderBy("run_date").collect()]
    for d in dates:
        one = df.filter(F.col("run_date") == F.lit(d)).drop("run_date")
        one.hint("rebalance", "source_list").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("source_list").parquet(
            f"{out.rstrip('/')}/refresh/run_date={d:%Y-%m-%d}"
        )
    return dates


def publish_refresh_stats(spark: SparkSession, root: str, out: str) -> list:
    return store_refresh_stats(read_table(spark, root, "tracked_ids"), responses(spark, root), out)


def publish_stats_timeseries(spark: SparkSession, root: str, out: str) -> None:
    """The engagement series by observation day and list."""
    series = engagement.stats_timeseries(spark, root)
    write_partitioned(series, f"{out}/series", ("obs_day", "source_list"))


# ---------------------------------------------------------------------------
# Movie and series catalogs

def store_movies(log: DataFrame, seeds: DataFrame, out: str, max_rows: int = 500) -> None:
    """Movies by run day in files of at most ``max_rows``, their rejects with
    the reason beside them, and every raw movie document by run day."""
    movies = catalog.build_movie_catalog(log, seeds).withColumn("run_day", F.to_date("scrapedate"))
    write_chunked(movies, f"{out}/movies", max_rows, ("run_day",))
    catalog.build_movie_rejects(log, seeds).write.mode("overwrite").parquet(f"{out}/movie_rejects")
    write_raw_json(_archive(log, ["movie"]), f"{out}/raw", ("endpoint", "run_day"))


def publish_movies(spark: SparkSession, root: str, out: str, max_rows: int = 500) -> None:
    store_movies(responses(spark, root), read_table(spark, root, "crawl_seeds"), out, max_rows)


def store_series(log: DataFrame, seeds: DataFrame, out: str, max_rows: int = 100) -> None:
    """Series in files of at most ``max_rows`` (labelled by seed numbers in
    the chunk table), rejects with the reason, episode documents and the raw
    series and episode documents by run day."""
    series = catalog.build_series_catalog(log, seeds).withColumn("run_day", F.to_date("scrapedate"))
    write_chunked(series, f"{out}/series", max_rows, ("run_day",))
    catalog.build_series_catalog_chunks(series).write.mode("overwrite").parquet(f"{out}/series_chunks")
    catalog.build_series_rejects(log, seeds).write.mode("overwrite").parquet(f"{out}/series_rejects")
    docs = catalog.build_episode_documents(log).join(_run_days(log), "run_id")
    # The episodes are JSON text already, so they go into the document as they are.
    head = F.regexp_replace(F.to_json(F.struct("run_id", "id", "n_episodes")), r"\}$", "")
    body = F.concat(head, F.lit(',"episodes":['), F.array_join("episodes", ","), F.lit("]}"))
    docs.select("run_day", body.alias("body")).hint(
        "rebalance", "run_day"
    ).write.mode("overwrite").partitionBy("run_day").option("compression", "gzip").text(f"{out}/episodes")
    write_raw_json(_archive(log, ["series", "episodes"]), f"{out}/raw", ("endpoint", "run_day"))


def publish_series(spark: SparkSession, root: str, out: str, max_rows: int = 100) -> None:
    store_series(responses(spark, root), read_table(spark, root, "crawl_seeds"), out, max_rows)


# ---------------------------------------------------------------------------
# Archives: TSV drops and page views

def store_tsv_snapshots(tsv: DataFrame, heads: DataFrame, out: str) -> list:
    """One Parquet table per dataset, partitioned by drop date.

    A drop already stored for a dataset is skipped.  A dataset whose source
    did not answer HTTP 200 is not written at all; the names of those
    datasets are returned.
    """
    status = {
        r["dest"]: r["http_status"]
        for r in heads.filter(F.col("dest").startswith(archives.TSV_PREFIX)).select("dest", "http_status").collect()
    }
    aborted = []
    for d in sorted(r["dataset"] for r in tsv.select("dataset").distinct().collect()):
        if status.get(f"{archives.TSV_PREFIX}{d}.tsv.gz") != 200:
            aborted.append(d)
            continue
        long = tsv_long_form(tsv.filter(F.col("dataset") == d)).drop("dataset")
        write_idempotent(long, f"{out.rstrip('/')}/{d}", ("drop_date",), on_exists="skip")
    return aborted


def publish_tsv_snapshots(spark: SparkSession, root: str, out: str) -> list:
    return store_tsv_snapshots(read_table(spark, root, "tsv_lines"), read_table(spark, root, "remote_heads"), out)


def publish_pageviews(spark: SparkSession, root: str, out: str) -> None:
    """Page-view counts by month from files stored whole, rejected lines
    quarantined with file and reason, and the files still missing or
    incomplete in storage."""
    traffic = read_table(spark, root, "traffic_lines")
    heads = read_table(spark, root, "remote_heads")
    stored = read_table(spark, root, "stored_objects")
    write_partitioned(archives.build_ingest_pageviews(traffic, heads, stored), f"{out}/pageviews", ("month",))
    write_partitioned(archives.build_pageview_rejects(traffic, heads, stored), f"{out}/rejected", ("month",))
    archives.build_pageview_copy_plan(heads, stored).write.mode("overwrite").parquet(f"{out}/to_copy")


def publish_pagecounts(spark: SparkSession, root: str, out: str) -> None:
    """Page counts of the chosen part files by language and month, rejected
    lines quarantined with file and reason, and the chosen files that have no
    landed lines."""
    lines = read_table(spark, root, "pagecount_lines")
    parts = archives.pagecount_parts(spark, root)
    write_partitioned(archives.build_pagecount_ingest(lines, parts), f"{out}/pagecounts", ("lang", "month"))
    write_partitioned(archives.build_pagecount_rejects(lines, parts), f"{out}/rejected", ("lang", "month"))
    archives.build_pagecount_missing(lines, parts).write.mode("overwrite").parquet(f"{out}/missing")


def publish_raw_archive(spark: SparkSession, root: str, out: str) -> None:
    """Every ok response as a gzip JSON line, by endpoint and archive day."""
    write_raw_json(build_raw_response_archive(responses(spark, root)), out, ("endpoint", "archive_day"))


# ---------------------------------------------------------------------------
# Link history

def store_link_history(revs: DataFrame, out: str) -> None:
    """Gzip link files per dump file, then the per-file statistics."""
    write_features_and_stats(
        links.build_raw_link_history(revs), links.build_link_extraction_stats(revs),
        f"{out}/links", f"{out}/stats", ("source_file",),
    )


def publish_link_history(spark: SparkSession, root: str, out: str) -> None:
    store_link_history(links.revisions(spark, root), out)


def publish_link_snapshots(spark: SparkSession, root: str, out: str) -> None:
    """Link files and statistics files per dump file and snapshot date, under fixed names."""
    store_link_snapshot_files(links.revisions(spark, root), f"{out}/snapshots", f"{out}/snapshot_stats")
