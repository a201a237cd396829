"""Archive jobs: copy plans, file catalogs, TSV drops and hourly page views.

The byte copying itself belongs to the storage layer; these jobs decide what
to copy (anti-joins of wanted files against the storage inventory), describe
it (byte ranges, destination keys) and load the landed text files as typed
tables.  File-level tables are small and joined to line-level data by
``source_file``; adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import zero_pad
from ..lake import read_table
from ..operators.html import drop_navigation, extract_hrefs
from ..operators.ordering import top_n
from ..sources.text_tables import (
    parse_part_index,
    parse_traffic_lines,
    tsv_long_form,
)

# Dump jobs whose files are mirrored.
DUMP_JOBS = ("metahistory7zdump", "metahistorybz2dump")
DUMP_HOST = "https://dumps.example.org"
BLOCK_BYTES = 64 * 1024 * 1024

# Languages whose pagecount parts are loaded.
PAGECOUNT_LANGS = ("en", "it", "de")

TSV_PREFIX = "titles/datasets/"
PAGEVIEW_PREFIX = "dump/pageviews/"


# ---------------------------------------------------------------------------
# Copy plans

def available(heads: DataFrame, prefix: str) -> DataFrame:
    """Remote files under ``prefix`` that answered HTTP 200."""
    return heads.filter(F.col("dest").startswith(prefix) & (F.col("http_status") == 200))


def build_tsv_downloads_needed(heads: DataFrame, stored: DataFrame) -> DataFrame:
    return available(heads, TSV_PREFIX).join(stored.select("dest"), "dest", "left_anti").select("url", "dest", "size")


def tsv_downloads_needed(spark: SparkSession, root: str) -> DataFrame:
    """TSV datasets available at the source but absent from storage."""
    return build_tsv_downloads_needed(read_table(spark, root, "remote_heads"), read_table(spark, root, "stored_objects"))


def build_pageview_copy_plan(heads: DataFrame, stored: DataFrame) -> DataFrame:
    s = stored.select("dest", F.col("size").alias("stored_size"))
    j = available(heads, PAGEVIEW_PREFIX).join(s, "dest", "left")
    return j.filter(F.col("stored_size").isNull() | ~(F.col("stored_size").eqNullSafe(F.col("size")))).select(
        "url", "dest", "size",
        F.when(F.col("stored_size").isNull(), F.lit("missing")).otherwise(F.lit("incomplete")).alias("state"),
    )


def pageview_copy_plan(spark: SparkSession, root: str) -> DataFrame:
    """Page-view files missing from storage or stored with another size."""
    return build_pageview_copy_plan(read_table(spark, root, "remote_heads"), read_table(spark, root, "stored_objects"))


def build_object_inventory(stored: DataFrame) -> DataFrame:
    """Stored objects with their size; zero-byte objects are left out, as a
    file listing of the store would omit them."""
    return stored.filter(F.col("size") > 0).select("dest", "size")


def object_inventory_scan(spark: SparkSession, root: str) -> DataFrame:
    return build_object_inventory(read_table(spark, root, "stored_objects"))


# ---------------------------------------------------------------------------
# Directory listings and part indexes

def build_listing_links(pages: DataFrame) -> DataFrame:
    links = extract_hrefs(pages, ["source", "month"])
    return drop_navigation(links)


def listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Hrefs of every listing page in document order, minus sort and parent links."""
    return build_listing_links(read_table(spark, root, "listing_pages"))


def build_pageview_file_list(pages: DataFrame) -> DataFrame:
    links = build_listing_links(pages.filter(F.col("source") == "pageviews"))
    files = links.filter(F.col("href").startswith("pageviews-")).select("month", "href").distinct()
    w = Window.partitionBy("month").orderBy("href")
    return files.withColumn("file_rank", F.row_number().over(w).cast("bigint"))


def pageview_file_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted unique page-view data files listed for each month."""
    return build_pageview_file_list(read_table(spark, root, "listing_pages"))


def build_part_index_rows(index_lines: DataFrame) -> DataFrame:
    return parse_part_index(index_lines)


def part_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Headerless whitespace part index parsed into file and language rows."""
    return build_part_index_rows(read_table(spark, root, "part_index_lines"))


def build_pagecount_parts(pages: DataFrame, index_lines: DataFrame, langs=PAGECOUNT_LANGS) -> DataFrame:
    listed = (
        build_listing_links(pages.filter(F.col("source") == "pagecounts"))
        .select("month", F.col("href").alias("file"))
        .distinct()
    )
    idx = build_part_index_rows(index_lines).filter(F.col("lang").isin(*langs)).select("month", "file", "lang")
    return listed.join(idx, ["month", "file"], "inner").select("month", "lang", "file").distinct()


def pagecount_parts(spark: SparkSession, root: str) -> DataFrame:
    """Pagecount part files listed in a month and indexed under a wanted language."""
    return build_pagecount_parts(read_table(spark, root, "listing_pages"), read_table(spark, root, "part_index_lines"))


def pagecount_destinations(parts: DataFrame) -> DataFrame:
    """Storage key of each chosen part file."""
    return parts.withColumn(
        "dest", F.concat_ws("/", F.lit("pagecounts-raw-sorted"), "lang", "month", "file")
    )


# Hour stamp of a pagecount file, the only names that carry one.
PAGECOUNT_FILE = r"^pagecounts-(\d{8})-(\d{6})\.gz$"


def _chosen_pagecounts(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """The parsed lines of the chosen part files, with lang, month and file.

    A part indexed under two languages is stored, and counted, under both. The
    chosen parts are one row per listed file, a table as small as the listings.
    """
    dests = pagecount_destinations(parts).withColumnRenamed("dest", "source_file")
    return parse_traffic_lines(lines).drop("month", "hour").join(dests, "source_file")


def build_pagecount_ingest(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Typed counts of the chosen part files that have landed.

    ``lines`` are (source_file, line) with the stored path of each file. Lines
    that say the same are one row, with their number in ``n``; projects and
    titles stay as written. ``hour`` comes from the file's name.
    """
    counted = _chosen_pagecounts(lines, parts).filter(F.col("reason").isNull()).groupBy(
        "lang", "month", "file", "project", "title", "views", "bytes"
    ).agg(F.count(F.lit(1)).alias("n"))
    stamp = F.concat(F.regexp_extract("file", PAGECOUNT_FILE, 1), F.regexp_extract("file", PAGECOUNT_FILE, 2))
    hour = F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")
    return counted.select("lang", "month", "file", hour.alias("hour"), "project", "title", "views", "bytes", "n")


def pagecount_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly page counts of the part files chosen per language and month."""
    return build_pagecount_ingest(read_table(spark, root, "pagecount_lines"), pagecount_parts(spark, root))


def build_pagecount_rejects(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Lines of the chosen files that aren't counts, with the reason."""
    rejected = _chosen_pagecounts(lines, parts).filter(F.col("reason").isNotNull())
    return rejected.select("lang", "month", "file", "line", "reason")


def build_pagecount_missing(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Chosen files without any landed line."""
    landed = lines.select(F.col("source_file").alias("dest")).distinct()
    return pagecount_destinations(parts).join(landed, "dest", "left_anti").select("lang", "month", "file", "dest")


def landed_pagecount_lines(spark: SparkSession, storage_root: str) -> DataFrame:
    """(source_file, line) of the stored pagecount files under
    ``storage_root``, keyed by their path relative to it."""
    from ..sources.files import read_lines

    base = storage_root.rstrip("/")
    lines = read_lines(spark, f"{base}/pagecounts-raw-sorted", "pagecounts-*")
    rel = F.regexp_extract("source_file", r"(pagecounts-raw-sorted/[^/]+/[^/]+/[^/]+)$", 1)
    return lines.select(rel.alias("source_file"), "line")


# ---------------------------------------------------------------------------
# Dump manifests

def build_dump_file_catalog(manifests: DataFrame, jobs=DUMP_JOBS) -> DataFrame:
    m = manifests.select(
        "wiki", "dump_date", F.from_json("body", schemas.DUMP_MANIFEST)["jobs"].alias("jobs")
    )
    j = m.select("wiki", "dump_date", F.explode("jobs").alias("job", "j")).filter(F.col("job").isin(*jobs))
    f = j.select("wiki", "dump_date", "job", F.explode("j.files").alias("file", "f"))
    lang = F.regexp_replace("wiki", "wiki$", "")
    return f.select(
        "wiki", "dump_date", "job", "file",
        F.concat(F.lit(DUMP_HOST), F.col("f.url")).alias("url"),
        F.col("f.size").alias("size"),
        F.concat_ws("/", F.lit("dumps"), lang, F.date_format("dump_date", "yyyyMMdd"), "job", "file").alias("dest"),
    )


def dump_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """History dump files per wiki and job with URL, size and destination key."""
    return build_dump_file_catalog(read_table(spark, root, "dump_manifests"))


def expand_byte_ranges(files: DataFrame, chunk: int = BLOCK_BYTES, size: str = "size") -> DataFrame:
    """One row per block: (block_id, offset, length); the last block is short,
    size 0 or null gives no rows."""
    s = F.col(size)
    nblocks = F.floor((s + F.lit(chunk - 1)) / F.lit(chunk)).cast("bigint")
    ids = F.when(s > 0, F.sequence(F.lit(0).cast("bigint"), nblocks - 1))
    out = files.withColumn("block_id", F.explode(ids))
    off = F.col("block_id") * F.lit(chunk)
    return out.withColumn("offset", off.cast("bigint")).withColumn(
        "length", F.least(F.lit(chunk).cast("bigint"), s - off).cast("bigint")
    )


def build_dump_copy_blocks(manifests: DataFrame, chunk: int = BLOCK_BYTES) -> DataFrame:
    files = build_dump_file_catalog(manifests).select("wiki", "dump_date", "job", "file", "size")
    b = expand_byte_ranges(files, chunk)
    return b.select(
        "wiki", "dump_date", "job", "file", "block_id", zero_pad("block_id").alias("block_name"), "offset", "length"
    )


def dump_copy_blocks(spark: SparkSession, root: str) -> DataFrame:
    """64 MiB byte ranges for copying every dump file."""
    return build_dump_copy_blocks(read_table(spark, root, "dump_manifests"))


# ---------------------------------------------------------------------------
# TSV drops

def build_snapshot_tsv_datasets(tsv: DataFrame) -> DataFrame:
    return tsv_long_form(tsv)


def snapshot_tsv_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every dated TSV drop in long form: one row per line and header field."""
    return build_snapshot_tsv_datasets(read_table(spark, root, "tsv_lines"))


def build_rating_changes(tsv: DataFrame) -> DataFrame:
    """Rating or vote changes of a title between consecutive drops where it appears."""
    long = tsv_long_form(tsv.filter(F.col("dataset") == "title.ratings"))
    wide = long.groupBy("drop_date", "line_no").agg(
        F.max(F.when(F.col("field") == "tconst", F.col("value"))).alias("tconst"),
        F.max(F.when(F.col("field") == "averageRating", F.col("num_value"))).alias("rating"),
        F.max(F.when(F.col("field") == "numVotes", F.col("value"))).alias("votes_text"),
    )
    wide = wide.filter(F.col("tconst").isNotNull()).withColumn(
        "votes", F.when(F.col("votes_text").rlike(r"^[0-9]+$"), F.col("votes_text").try_cast("bigint"))
    )
    per_drop = wide.repartition("tconst").groupBy("tconst", "drop_date").agg(
        F.max_by(F.struct("rating", "votes"), "line_no").alias("r")
    )
    w = Window.partitionBy("tconst").orderBy("drop_date")
    seq = per_drop.select(
        "tconst", "drop_date",
        F.lag("drop_date").over(w).alias("prev_drop_date"),
        F.lag("r.rating").over(w).alias("prev_rating"),
        F.col("r.rating").alias("rating"),
        F.lag("r.votes").over(w).alias("prev_votes"),
        F.col("r.votes").alias("votes"),
    )
    changed = ~F.col("prev_rating").eqNullSafe(F.col("rating")) | ~F.col("prev_votes").eqNullSafe(F.col("votes"))
    return seq.filter(F.col("prev_drop_date").isNotNull() & changed)


def rating_changes(spark: SparkSession, root: str) -> DataFrame:
    return build_rating_changes(read_table(spark, root, "tsv_lines"))


# ---------------------------------------------------------------------------
# Hourly page views

def complete_files(heads: DataFrame, stored: DataFrame) -> DataFrame:
    """Files available at the source and stored whole (same size)."""
    return (
        heads.filter(F.col("http_status") == 200)
        .select("dest", "size")
        .join(stored.select("dest", "size"), ["dest", "size"], "inner")
        .select(F.col("dest").alias("source_file"))
        .distinct()
    )


def _landed_lines(traffic: DataFrame, heads: DataFrame, stored: DataFrame) -> DataFrame:
    return parse_traffic_lines(traffic.join(complete_files(heads, stored), "source_file", "left_semi"))


def build_ingest_pageviews(traffic: DataFrame, heads: DataFrame, stored: DataFrame) -> DataFrame:
    p = _landed_lines(traffic, heads, stored).filter(F.col("reason").isNull())
    return p.groupBy("source_file", "month", "hour", "project", "title", "views", "bytes").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    ).select("source_file", "month", "hour", "project", "title", "views", "bytes", "n")


def ingest_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Typed page-view counts from hourly files stored complete."""
    return build_ingest_pageviews(
        read_table(spark, root, "traffic_lines"), read_table(spark, root, "remote_heads"),
        read_table(spark, root, "stored_objects"),
    )


def build_pageview_rejects(traffic: DataFrame, heads: DataFrame, stored: DataFrame) -> DataFrame:
    """Quarantined lines of complete files with the reason they were rejected."""
    p = _landed_lines(traffic, heads, stored)
    return p.filter(F.col("reason").isNotNull()).select("source_file", "month", "hour", "line", "reason")


def build_top_pages_monthly(ingested: DataFrame, n: int = 20) -> DataFrame:
    per_title = ingested.groupBy("month", "project", "title").agg(
        F.sum(F.col("views") * F.col("n")).cast("bigint").alias("views")
    )
    ranked = top_n(per_title, ["month", "project"], [F.col("views").desc(), F.col("title").asc()], n,
                   name="rank", salt_on=["title"])
    return ranked.select("month", "project", F.col("rank").cast("int").alias("rank"), "title", "views")


def top_pages_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most viewed titles per project and month."""
    return build_top_pages_monthly(ingest_pageviews(spark, root))


def build_project_traffic_totals(traffic: DataFrame, heads: DataFrame, stored: DataFrame) -> DataFrame:
    p = _landed_lines(traffic, heads, stored)
    ok = p.filter(F.col("reason").isNull())
    totals = ok.groupBy("hour", "project").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count_distinct("title").cast("bigint").alias("titles"),
    )
    rejected = p.filter(F.col("reason").isNotNull()).groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected")
    )
    return totals.join(rejected, "hour", "left").select(
        "hour", "project", "views", "titles", F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")
    )


def project_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly views and distinct titles per project, with rejected line counts."""
    return build_project_traffic_totals(
        read_table(spark, root, "traffic_lines"), read_table(spark, root, "remote_heads"),
        read_table(spark, root, "stored_objects"),
    )


def build_approx_view_quantiles(traffic: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of views per line (Greenwald-Khanna
    summaries merged across tasks; rank error at most lines / accuracy)."""
    ok = parse_traffic_lines(traffic).filter(F.col("reason").isNull())
    g = ok.groupBy("month", "project").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.percentile_approx("views", [0.5, 0.99], accuracy).alias("q"),
    )
    return g.select("month", "project", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def approx_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_view_quantiles(read_table(spark, root, "traffic_lines"))


def build_approx_heavy_titles(traffic: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles with at least ``share`` of their project's monthly views.

    The lines are scanned once: per-title sums are aggregated map-side, and
    the monthly totals are derived from those sums, not from a second scan.
    """
    ok = parse_traffic_lines(traffic).filter(F.col("reason").isNull())
    per_title = ok.groupBy("month", "project", "title").agg(F.sum("views").alias("v"))
    totals = per_title.groupBy("month", "project").agg(F.sum("v").alias("t"))
    j = per_title.join(totals, ["month", "project"])
    return j.filter((F.col("t") > 0) & (F.col("v") >= F.col("t") * F.lit(share))).select(
        "month", "project", "title", (F.col("v") / F.col("t")).cast("double").alias("share")
    )


def approx_heavy_titles(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_heavy_titles(read_table(spark, root, "traffic_lines"))
