"""Engagement jobs over counter samples: time series, growth, daily leaders,
author and tag activity.

Samples come from metadata responses, each observed at its response's
fetch time.  Every per-artwork or per-day choice is a ``max_by``/``min_by``
aggregate over an explicit ordering, combined map-side before the shuffle,
and rankings split hot groups with salted partial top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table, responses
from ..operators.ordering import top_n
from .artworks import (
    build_daily_artworks,
    build_daily_stats_samples,
    build_popular_stats_samples,
    build_refresh_stats,
    listing_elements,
    metadata_elements,
)

SERIES_COLUMNS = ["deviationid", "obs_day", "source_list", "stats_time", "views", "favourites", "comments", "downloads"]

# Unicode white space at either end of a tag.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def counter_samples(log: DataFrame) -> DataFrame:
    """Metadata elements that carry stats, with the response's fetch time.

    A response landed twice yields the same (response_id, pos) twice; the
    aggregates below are insensitive to such copies.
    """
    return metadata_elements(log).filter(F.col("stats").isNotNull() & F.col("deviationid").isNotNull()).select(
        "response_id", "pos", "fetched_at", "deviationid",
        F.col("stats.views").alias("views"), F.col("stats.favourites").alias("favourites"),
    )


def build_stats_timeseries(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """One point per (artwork, observation day, list) from all sampling jobs."""
    daily = build_daily_stats_samples(log).withColumn("source_list", F.lit("daily"))
    run_ranges = (
        log.filter((F.col("endpoint") == "popular") & F.col("timerange").isNotNull())
        .select("run_id", F.concat(F.lit("popular-"), F.col("timerange")).alias("source_list"))
        .distinct()
    )
    popular = build_popular_stats_samples(log).join(run_ranges, "run_id")
    refresh = build_refresh_stats(tracked, log)
    cols = ["run_id", "deviationid", "source_list", "stats_time", "views", "favourites", "comments", "downloads"]
    allp = daily.select(*cols).unionByName(popular.select(*cols)).unionByName(refresh.select(*cols))
    allp = allp.withColumn("obs_day", F.to_date("stats_time"))
    latest = allp.groupBy("deviationid", "obs_day", "source_list").agg(
        F.max_by(
            F.struct("stats_time", "views", "favourites", "comments", "downloads"),
            F.struct("stats_time", "run_id"),
        ).alias("p")
    )
    return latest.select("deviationid", "obs_day", "source_list", "p.*").select(*SERIES_COLUMNS)


def stats_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Engagement time series per artwork, one point per day and list."""
    return build_stats_timeseries(responses(spark, root), read_table(spark, root, "tracked_ids"))


def build_artwork_engagement_growth(log: DataFrame) -> DataFrame:
    s = counter_samples(log)
    order = F.struct("fetched_at", "response_id", "pos")
    vals = F.struct("views", "favourites")
    g = s.groupBy("deviationid").agg(
        F.count_distinct("response_id", "pos").cast("bigint").alias("n_samples"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min_by(vals, order).alias("f"),
        F.max_by(vals, order).alias("l"),
    )
    return g.select(
        "deviationid", "n_samples", "first_seen", "last_seen",
        F.col("f.views").alias("first_views"), F.col("l.views").alias("last_views"),
        (F.col("l.views") - F.col("f.views")).alias("views_gain"),
        F.col("f.favourites").alias("first_favourites"), F.col("l.favourites").alias("last_favourites"),
    )


def artwork_engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    """First and last observed counters per artwork and the views gained."""
    return build_artwork_engagement_growth(responses(spark, root))


def build_top_viewed_per_day(log: DataFrame, n: int = 10) -> DataFrame:
    s = counter_samples(log).filter(F.col("views").isNotNull())
    per_day = s.groupBy(F.to_date("fetched_at").alias("day"), "deviationid").agg(
        F.max_by("views", F.struct("fetched_at", "response_id", "pos")).alias("views")
    )
    ranked = top_n(per_day, ["day"], [F.col("views").desc(), F.col("deviationid").asc()], n, salt_on=["deviationid"])
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "deviationid", "views")


def top_viewed_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Ten most viewed artworks per day by their latest sample of the day."""
    return build_top_viewed_per_day(responses(spark, root))


def build_author_feature_counts(log: DataFrame) -> DataFrame:
    el = listing_elements(log, "daily").select(
        "scope", "fetched_at", "response_id", "pos",
        F.col("a.deviationid").alias("deviationid"),
        F.col("a.author.userid").alias("author_userid"),
        F.col("a.author.username").alias("username"),
    ).filter(F.col("author_userid").isNotNull())
    return el.groupBy("author_userid").agg(
        F.max_by("username", F.struct("fetched_at", "response_id", "pos")).alias("username"),
        F.count_distinct("deviationid").cast("bigint").alias("artworks"),
        F.count_distinct("scope").cast("bigint").alias("featured_days"),
    )


def author_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artworks and featured days per author in the daily picks."""
    return build_author_feature_counts(responses(spark, root))


def build_tag_trends(daily: DataFrame) -> DataFrame:
    tags = daily.select(
        "featured_day", "deviationid", F.explode("tags").alias("tag")
    ).select(
        "featured_day", "deviationid", F.lower(F.regexp_replace("tag", EDGE_SPACE, "")).alias("tag")
    ).filter(F.col("tag").isNotNull() & (F.col("tag") != ""))
    return tags.groupBy(F.date_format("featured_day", "yyyy-MM").alias("month"), "tag").agg(
        F.count_distinct("featured_day", "deviationid").cast("bigint").alias("artworks")
    )


def tag_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly number of featured artworks carrying each tag, case-insensitive."""
    return build_tag_trends(build_daily_artworks(responses(spark, root)))
