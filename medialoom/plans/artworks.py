"""Artwork jobs: daily picks, popular listings, metadata and engagement samples.

Input is the response log (one row per landed API response).  Each job
filters to the endpoints it needs, parses bodies with a narrow declared
schema, explodes the envelope with its position, keeps the last record per
key with ``max_by`` and joins listings to metadata on (scope, id).  Groupings
and joins share their keys so Spark reuses one hash partitioning between
them; run-level facts (the run's first fetch time) are tiny aggregates that
adaptive execution broadcasts when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.arrays import pluck
from ..functions.responses import is_ok
from ..functions.text import raw_supplementary
from ..functions.time import from_epoch, truncate_millis, utc_wall, wall_clock
from ..lake import read_table, responses
from ..operators.ordering import latest_by, number_within
from ..operators.paging import KEPT_LABELS, MAX_OFFSET, label_popular_attempts

# Time ranges the popular endpoint accepts.
TIMERANGES = ("24hr", "3days", "1week", "1month", "alltime")

DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

ARTWORK_COLUMNS = [
    "deviationid", "printid", "published_time", "url", "title", "category", "category_path",
    "author_userid", "author_username", "author_type", "allows_comments", "is_mature",
    "is_downloadable",
]

STATS_COLUMNS = ["views", "views_today", "favourites", "comments", "downloads", "downloads_today"]


def _is_day(scope: str = "scope"):
    return F.col(scope).rlike(DAY_PATTERN)


def _is_list_name(scope: str = "scope"):
    return ~_is_day(scope) & ~F.col(scope).startswith("/")


def validate_timeranges(timeranges) -> tuple[str, ...]:
    """Reject unknown time ranges before any work is planned."""
    bad = [t for t in timeranges if t not in TIMERANGES]
    if bad:
        raise ValueError(f"unknown popular time range(s): {bad}; allowed: {TIMERANGES}")
    return tuple(timeranges)


def run_times(log: DataFrame) -> DataFrame:
    """(run_id, run_ts): the first fetch instant of every run, over all its rows."""
    return log.groupBy("run_id").agg(F.min("fetched_at").alias("run_ts"))


def listing_elements(log: DataFrame, endpoint: str) -> DataFrame:
    """Every result of ok listing responses of ``endpoint`` with its position."""
    parsed = log.filter((F.col("endpoint") == endpoint) & is_ok()).select(
        "response_id", "run_id", "scope", "seq", "timerange", "offset", "fetched_at",
        F.from_json("body", schemas.LISTING).alias("doc"),
    )
    return parsed.select(
        "response_id", "run_id", "scope", "seq", "timerange", "offset", "fetched_at",
        F.posexplode("doc.results").alias("pos", "a"),
    )


def flatten_artwork(a: str = "a") -> list:
    """The listing part of an artwork row (author fields flattened)."""
    return [
        F.col(f"{a}.deviationid").alias("deviationid"),
        F.col(f"{a}.printid").alias("printid"),
        from_epoch(F.col(f"{a}.published_time")).alias("published_time"),
        F.col(f"{a}.url").alias("url"),
        F.col(f"{a}.title").alias("title"),
        F.col(f"{a}.category").alias("category"),
        F.col(f"{a}.category_path").alias("category_path"),
        F.col(f"{a}.author.userid").alias("author_userid"),
        F.col(f"{a}.author.username").alias("author_username"),
        F.col(f"{a}.author.type").alias("author_type"),
        F.col(f"{a}.allows_comments").alias("allows_comments"),
        F.col(f"{a}.is_mature").alias("is_mature"),
        F.col(f"{a}.is_downloadable").alias("is_downloadable"),
    ]


def metadata_elements(log: DataFrame) -> DataFrame:
    """Every element of ok metadata responses with its position."""
    parsed = log.filter((F.col("endpoint") == "metadata") & is_ok()).select(
        "response_id", "run_id", "scope", "seq", "timerange", "fetched_at",
        F.from_json("body", schemas.METADATA).alias("doc"),
    )
    return parsed.select(
        "response_id", "run_id", "scope", "seq", "timerange", "fetched_at",
        F.posexplode("doc.metadata").alias("pos", "m"),
    ).select(
        "response_id", "run_id", "scope", "seq", "timerange", "fetched_at", "pos",
        F.col("m.deviationid").alias("deviationid"),
        F.col("m.title").alias("md_title"),
        F.col("m.description").alias("description"),
        F.col("m.license").alias("license"),
        pluck("m.tags", "tag_name").alias("tags"),
        F.col("m.stats").alias("stats"),
    )


# ---------------------------------------------------------------------------
# Daily picks

DAILY_COLUMNS = ["featured_day", *ARTWORK_COLUMNS[:3], "daily_time", *ARTWORK_COLUMNS[3:],
                 "description", "license", "tags"]


def build_daily_artworks(log: DataFrame) -> DataFrame:
    """Artworks featured each day, joined to the day's latest metadata.

    Per (featured day, id) the listing of the latest response wins
    (fetched_at, response_id, position); artworks without metadata drop out.
    """
    cand = listing_elements(log, "daily").select(
        "scope", "fetched_at", "response_id", "pos",
        *flatten_artwork(),
        wall_clock(F.col("a.daily_deviation.time")).alias("daily_time"),
    ).filter(F.col("deviationid").isNotNull())
    listing = latest_by(
        cand, ["scope", "deviationid"], ["fetched_at", "response_id", "pos"],
        [c for c in ARTWORK_COLUMNS if c != "deviationid"] + ["daily_time"],
    )
    meta = metadata_elements(log).filter(_is_day())
    meta = latest_by(
        meta, ["scope", "deviationid"], ["fetched_at", "response_id", "pos"],
        ["description", "license", "tags"],
    )
    joined = listing.join(meta, ["scope", "deviationid"], "inner")
    return joined.withColumn("featured_day", F.col("scope").try_cast("date")).filter(
        F.col("featured_day").isNotNull()
    ).select(*DAILY_COLUMNS)


def daily_artworks(spark: SparkSession, root: str) -> DataFrame:
    """Artworks featured each day with author, tags and description."""
    return build_daily_artworks(responses(spark, root))


def build_daily_id_lists(log: DataFrame) -> DataFrame:
    """Ids listed on each featured day, taken before the metadata join."""
    el = listing_elements(log, "daily")
    return (
        el.select(
            F.col("scope").try_cast("date").alias("list_date"),
            F.lit("daily").alias("source_list"),
            F.col("a.deviationid").alias("ids"),
        )
        .filter(F.col("ids").isNotNull() & F.col("list_date").isNotNull())
        .distinct()
    )


def daily_id_lists(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_id_lists(responses(spark, root))


def _stats_select(prefix: str = "stats") -> list:
    return [F.col(f"{prefix}.{c}").alias(c) for c in STATS_COLUMNS]


def build_daily_stats_samples(log: DataFrame) -> DataFrame:
    """Counters from day-scoped metadata, one row per run and artwork."""
    el = metadata_elements(log).filter(_is_day() & F.col("stats").isNotNull() & F.col("deviationid").isNotNull())
    latest = latest_by(el, ["run_id", "deviationid"], ["fetched_at", "response_id", "pos"], ["stats"])
    rt = run_times(log)
    return latest.join(rt, "run_id").select(
        "run_id", "deviationid", truncate_millis(utc_wall("run_ts")).alias("stats_time"), *_stats_select()
    )


def daily_stats_samples(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_stats_samples(responses(spark, root))


def build_latest_artwork_metadata(log: DataFrame) -> DataFrame:
    """Latest metadata record per artwork over all metadata responses.

    Records are counted by themselves: a distinct count beside the latest
    record would send the descriptions of all records through the shuffle.
    """
    el = metadata_elements(log).filter(F.col("deviationid").isNotNull())
    counts = el.select("deviationid", "response_id", "pos").distinct().groupBy("deviationid").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records")
    )
    return latest_by(
        el, ["deviationid"], ["fetched_at", "response_id", "pos"],
        ["fetched_at", "md_title", "description", "license", "tags", "stats.views", "stats.favourites"],
    ).join(counts, "deviationid").select(
        "deviationid", "fetched_at", F.col("md_title").alias("title"), "description", "license", "tags",
        "views", "favourites", "n_records",
    )


def latest_artwork_metadata(spark: SparkSession, root: str) -> DataFrame:
    return build_latest_artwork_metadata(responses(spark, root))


def build_daily_backfill_gaps(log: DataFrame) -> DataFrame:
    """Days between the first and last daily scope without an ok daily listing."""
    daily = (
        log.filter(F.col("endpoint") == "daily")
        .select("response_id", F.col("scope").try_cast("date").alias("day"), is_ok().alias("ok"))
        .filter(F.col("day").isNotNull())
    )
    per_day = daily.groupBy("day").agg(
        F.count_distinct("response_id").cast("bigint").alias("attempts"),
        F.max(F.col("ok").cast("int")).alias("any_ok"),
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return (
        span.join(per_day, "day", "left")
        .filter(F.coalesce(F.col("any_ok"), F.lit(0)) == 0)
        .select("day", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )


def daily_backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_backfill_gaps(responses(spark, root))


def build_positional_metadata_join(log: DataFrame) -> DataFrame:
    """The older sort-and-zip join: both sides sorted and paired by position."""
    listed = (
        listing_elements(log, "daily")
        .select("scope", F.col("a.deviationid").alias("deviationid"))
        .filter(F.col("deviationid").isNotNull())
        .distinct()
    )
    meta = (
        metadata_elements(log).filter(_is_day()).select("scope", "deviationid")
        .filter(F.col("deviationid").isNotNull()).distinct()
    )
    lp = number_within(listed, ["scope"], ["deviationid"], "position")
    mp = number_within(meta, ["scope"], ["deviationid"], "position")
    return lp.join(mp, ["scope", "position", "deviationid"], "inner").select("scope", "position", "deviationid")


def positional_metadata_join(spark: SparkSession, root: str) -> DataFrame:
    return build_positional_metadata_join(responses(spark, root))


# ---------------------------------------------------------------------------
# Popular listings

def kept_popular_elements(log: DataFrame, timeranges=TIMERANGES) -> DataFrame:
    """Results of accepted popular pages below the offset cap, with position.

    Only the given time ranges are read; ``None`` keeps attempts of any
    time range, as recorded.
    """
    if timeranges is not None:
        timeranges = validate_timeranges(timeranges)
        log = log.filter(F.col("timerange").isin(*timeranges))
    pages = label_popular_attempts(log, with_results=True)
    kept = pages.filter(F.col("label").isin(*KEPT_LABELS) & (F.col("offset") < MAX_OFFSET))
    return kept.select(
        "response_id", "run_id", "scope", "timerange", "seq", "offset", "fetched_at",
        F.posexplode("results").alias("pos", "a"),
    )


POPULAR_COLUMNS = ["run_id", "timerange", "popular_category", *ARTWORK_COLUMNS[:3], "popular_time",
                   *ARTWORK_COLUMNS[3:], "description", "license", "tags"]


def build_popular_artworks(log: DataFrame, timeranges=TIMERANGES) -> DataFrame:
    """Popular artworks per run, time range and requested category, with metadata."""
    el = kept_popular_elements(log, timeranges).select(
        "run_id", "timerange", F.col("scope").alias("popular_category"), "seq", "pos", *flatten_artwork()
    ).filter(F.col("deviationid").isNotNull())
    listing = latest_by(
        el, ["run_id", "timerange", "popular_category", "deviationid"], ["seq", "pos"],
        [c for c in ARTWORK_COLUMNS if c != "deviationid"],
    )
    meta = metadata_elements(log).filter(F.col("scope").startswith("/")).withColumnRenamed("scope", "popular_category")
    meta = latest_by(meta, ["run_id", "popular_category", "deviationid"], ["seq", "pos"], ["description", "license", "tags"])
    rt = run_times(log)
    return (
        listing.join(meta, ["run_id", "popular_category", "deviationid"], "inner")
        .join(rt, "run_id")
        .withColumn("popular_time", utc_wall("run_ts"))
        .select(*POPULAR_COLUMNS)
    )


def popular_artworks(spark: SparkSession, root: str) -> DataFrame:
    return build_popular_artworks(responses(spark, root))


def build_popular_id_lists(log: DataFrame, timeranges=TIMERANGES) -> DataFrame:
    """One id list per popular run: the union of ids kept in all its categories."""
    el = kept_popular_elements(log, timeranges).select(
        "run_id", "timerange", F.col("a.deviationid").alias("ids")
    ).filter(F.col("ids").isNotNull()).distinct()
    rt = run_times(log)
    return el.join(rt, "run_id").select(
        "run_id",
        F.to_date("run_ts").alias("list_date"),
        F.concat(F.lit("popular-"), F.col("timerange")).alias("source_list"),
        "timerange",
        "ids",
    )


def popular_id_lists(spark: SparkSession, root: str) -> DataFrame:
    return build_popular_id_lists(responses(spark, root))


def build_popular_stats_samples(log: DataFrame) -> DataFrame:
    """Counters per artwork and popular run, from the run's latest metadata."""
    popular_runs = log.filter(F.col("endpoint") == "popular").select("run_id").distinct()
    el = (
        metadata_elements(log)
        .filter(F.col("scope").startswith("/") & F.col("stats").isNotNull() & F.col("deviationid").isNotNull())
        .join(popular_runs, "run_id", "left_semi")
    )
    latest = latest_by(el, ["run_id", "deviationid"], ["seq", "pos"], ["stats"])
    return latest.join(run_times(log), "run_id").select(
        "run_id", "deviationid", truncate_millis(utc_wall("run_ts")).alias("stats_time"), *_stats_select()
    )


def popular_stats_samples(spark: SparkSession, root: str) -> DataFrame:
    return build_popular_stats_samples(responses(spark, root))


def build_metadata_stage_counts(log: DataFrame) -> DataFrame:
    """Listed, metadata-returned and joined id counts per run and scope."""
    scopes = (
        log.filter(F.col("endpoint").isin("daily", "popular") & is_ok()).select("run_id", "scope").distinct()
    )
    daily_ids = listing_elements(log, "daily").select("run_id", "scope", F.col("a.deviationid").alias("id"))
    pop = label_popular_attempts(log, with_results=True).filter(F.col("label").isin(*KEPT_LABELS))
    pop_ids = pop.select("run_id", "scope", F.explode("results.deviationid").alias("id"))
    listed = daily_ids.unionByName(pop_ids).filter(F.col("id").isNotNull()).select(
        "run_id", "scope", "id", F.lit(1).alias("l"), F.lit(0).alias("m")
    )
    meta = metadata_elements(log).select(
        "run_id", "scope", F.col("deviationid").alias("id"), F.lit(0).alias("l"), F.lit(1).alias("m")
    ).filter(F.col("id").isNotNull())
    per_id = listed.unionByName(meta).groupBy("run_id", "scope", "id").agg(
        F.max("l").alias("l"), F.max("m").alias("m")
    )
    counts = per_id.groupBy("run_id", "scope").agg(
        F.sum("l").cast("bigint").alias("listed"),
        F.sum("m").cast("bigint").alias("with_metadata"),
        F.sum(F.col("l") * F.col("m")).cast("bigint").alias("joined"),
    )
    return scopes.join(counts, ["run_id", "scope"], "left").select(
        "run_id", "scope",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("listed", "with_metadata", "joined")],
    )


def metadata_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return build_metadata_stage_counts(responses(spark, root))


def build_distinct_listing_records(log: DataFrame) -> DataFrame:
    """Older dedupe: popular records equal as JSON text collapse per (run, scope)."""
    rec = log.filter((F.col("endpoint") == "popular") & is_ok()).select(
        "run_id", "scope", F.explode(F.from_json("body", schemas.LISTING_TEXT)["results"]).alias("record")
    )
    return rec.filter(F.col("record").isNotNull()).distinct().select(
        "run_id", "scope", F.get_json_object("record", "$.deviationid").alias("deviationid"),
        raw_supplementary("record").alias("record"),
    )


def distinct_listing_records(spark: SparkSession, root: str) -> DataFrame:
    return build_distinct_listing_records(responses(spark, root))


def build_category_overlap(log: DataFrame) -> DataFrame:
    """Artworks kept in two or more categories of the same run and time range."""
    el = kept_popular_elements(log).select(
        "run_id", "timerange", "scope", F.col("a.deviationid").alias("deviationid")
    ).filter(F.col("deviationid").isNotNull()).distinct()
    g = el.groupBy("run_id", "timerange", "deviationid").agg(
        F.array_sort(F.collect_set("scope")).alias("categories")
    )
    return g.withColumn("n_categories", F.size("categories").cast("bigint")).filter(
        F.col("n_categories") >= 2
    ).select("run_id", "timerange", "deviationid", "n_categories", "categories")


def category_overlap(spark: SparkSession, root: str) -> DataFrame:
    return build_category_overlap(responses(spark, root))


def build_popular_positions(log: DataFrame) -> DataFrame:
    """Best listing position per artwork, run, category and time range, over
    every recorded time range."""
    el = kept_popular_elements(log, timeranges=None).select(
        "run_id", "timerange", F.col("scope").alias("category"),
        F.col("a.deviationid").alias("deviationid"),
        (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("position"),
    ).filter(F.col("deviationid").isNotNull())
    return el.groupBy("run_id", "timerange", "category", "deviationid").agg(
        F.min("position").alias("best_position"), F.count(F.lit(1)).cast("bigint").alias("appearances")
    )


def popular_positions(spark: SparkSession, root: str) -> DataFrame:
    return build_popular_positions(responses(spark, root))


def build_approx_category_reach(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct artworks and authors per requested category (HyperLogLog++)."""
    pages = label_popular_attempts(log, with_results=True).filter(F.col("label").isin(*KEPT_LABELS))
    page_counts = pages.groupBy(F.col("scope").alias("category")).agg(F.count(F.lit(1)).cast("bigint").alias("pages"))
    el = pages.select(F.col("scope").alias("category"), F.explode("results").alias("a"))
    reach = el.groupBy("category").agg(
        F.approx_count_distinct("a.deviationid", rsd).cast("bigint").alias("artworks"),
        F.approx_count_distinct("a.author.userid", rsd).cast("bigint").alias("authors"),
    )
    return page_counts.join(reach, "category", "left").select(
        "category", "pages",
        F.coalesce("artworks", F.lit(0)).cast("bigint").alias("artworks"),
        F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
    )


def approx_category_reach(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_category_reach(responses(spark, root))


# ---------------------------------------------------------------------------
# Tracked id lists and counter refreshes

def clean_tracked_ids(ids: DataFrame) -> DataFrame:
    """Distinct (list_date, source_list, ids), ids exact, nulls dropped."""
    return ids.filter(F.col("ids").isNotNull()).select("list_date", "source_list", "ids").distinct()


def build_refresh_stats(tracked: DataFrame, log: DataFrame, days: int = 3) -> DataFrame:
    """New counter samples for ids listed from run_date - days to run_date - 1.

    Each listed id is expanded to the run dates that sample it, so the match
    to the run's metadata is one equi-join on (source_list, date, id).
    """
    el = metadata_elements(log).filter(_is_list_name() & F.col("deviationid").isNotNull())
    latest = latest_by(el, ["run_id", "scope", "deviationid"], ["seq", "pos"], ["stats"])
    rt = run_times(log).select("run_id", "run_ts", F.to_date("run_ts").alias("run_date"))
    meta = latest.join(rt, "run_id").withColumnRenamed("scope", "source_list")
    due = clean_tracked_ids(tracked).select(
        "source_list", F.col("ids").alias("deviationid"),
        F.explode(F.sequence(F.date_add("list_date", 1), F.date_add("list_date", days))).alias("run_date"),
    ).distinct()
    return meta.join(due, ["source_list", "deviationid", "run_date"], "inner").select(
        "run_id", "source_list", "deviationid",
        truncate_millis(utc_wall("run_ts")).alias("stats_time"), *_stats_select(),
    )


def refresh_stats(spark: SparkSession, root: str) -> DataFrame:
    return build_refresh_stats(read_table(spark, root, "tracked_ids"), responses(spark, root))


def build_due_for_sampling(tracked: DataFrame, days: int = 3) -> DataFrame:
    """Ids due for a counter sample on each day: listed on d, due d+1 .. d+days."""
    t = clean_tracked_ids(tracked)
    return t.select(
        "source_list", "ids", "list_date",
        F.explode(F.sequence(F.date_add("list_date", 1), F.date_add("list_date", days))).alias("due_date"),
    ).groupBy("due_date", "source_list", "ids").agg(F.min("list_date").alias("first_listed"))


def due_for_sampling(spark: SparkSession, root: str) -> DataFrame:
    return build_due_for_sampling(read_table(spark, root, "tracked_ids"))


def build_metadata_batches(tracked: DataFrame, size: int = 10) -> DataFrame:
    """Request batches of ``size`` ids per list in ascending id order."""
    t = clean_tracked_ids(tracked)
    numbered = number_within(t, ["list_date", "source_list"], ["ids"], "n")
    b = numbered.withColumn("batch", F.floor((F.col("n") - 1) / size).cast("bigint"))
    g = b.groupBy("list_date", "source_list", "batch").agg(
        F.min("n").alias("lo"), F.max("n").alias("hi"),
        F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("items"),
    )
    return g.select(
        "list_date", "source_list", "batch",
        F.concat_ws("-", F.col("lo").cast("string"), F.col("hi").cast("string")).alias("label"),
        F.col("items.ids").alias("ids"),
    )


def metadata_batches(spark: SparkSession, root: str) -> DataFrame:
    return build_metadata_batches(read_table(spark, root, "tracked_ids"))


def build_category_slugs(seeds: DataFrame) -> DataFrame:
    from ..functions.text import category_slug

    return (
        seeds.filter(F.col("seed_list") == "categories")
        .select(F.col("seed_value").alias("catpath"))
        .distinct()
        .select("catpath", category_slug("catpath").alias("slug"))
    )


def category_slugs(spark: SparkSession, root: str) -> DataFrame:
    return build_category_slugs(read_table(spark, root, "crawl_seeds"))
