"""Wiki link-history jobs: links per revision, yearly snapshots and their graphs.

Input is the flat revision table (one row per page revision, text included).
Links and sections are extracted in one projection per revision.  The
yearly snapshots choose, per page and date, the revision current at 00:00
UTC of 1 May; they are computed from revision metadata alone, and link
extraction then runs only on the chosen revisions.  Graph jobs iterate all
(wiki, date) graphs together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_title
from ..lake import read_table
from ..llm.tasks import probable
from ..operators.graph import connected_components, pagerank
from ..operators.ordering import top_n
from ..operators.wikitext import LINK_FIELDS, explode_links, headings, link_counts
from ..session import ensure_checkpoint_dir

REVISION_COLUMNS = [
    "wiki", "page_id", "page_title", "revision_id", "revision_parent_id", "revision_timestamp",
    "user_type", "user_username", "user_id", "revision_minor",
]

# Snapshots are taken at 00:00 UTC of 1 May of each of these years.
FIRST_SNAPSHOT_YEAR = 2001
LAST_SNAPSHOT_YEAR = 2020
SNAPSHOT_MONTH = 5
SNAPSHOT_DAY = 1


def snapshot_dates(first: int = FIRST_SNAPSHOT_YEAR, last: int = LAST_SNAPSHOT_YEAR) -> list[dt.date]:
    return [dt.date(y, SNAPSHOT_MONTH, SNAPSHOT_DAY) for y in range(first, last + 1)]


def revisions(spark: SparkSession, root: str) -> DataFrame:
    """The revision table; each revision_id occurs once, so no shuffle of
    the texts is needed to remove copies."""
    return read_table(spark, root, "wiki_revisions")


# ---------------------------------------------------------------------------
# Links of every revision

def build_raw_link_history(revs: DataFrame) -> DataFrame:
    """Every link of every revision with its revision and section columns."""
    links = explode_links(revs, [*REVISION_COLUMNS, "source_file"])
    return links.select(*REVISION_COLUMNS, *LINK_FIELDS, "source_file")


def raw_link_history(spark: SparkSession, root: str) -> DataFrame:
    return build_raw_link_history(revisions(spark, root))


def build_revision_sections(revs: DataFrame) -> DataFrame:
    return headings(revs, ["revision_id"])


def revision_sections(spark: SparkSession, root: str) -> DataFrame:
    """Section outline of each revision: number, level and name of every heading."""
    return build_revision_sections(revisions(spark, root))


def build_link_extraction_stats(revs: DataFrame) -> DataFrame:
    """Per dump file: distinct pages, revisions, revisions with text and links.

    Links are counted per revision inside the projection, so the statistics
    need no exploded link table.
    """
    per_rev = revs.select(
        "source_file", "page_id", F.col("text").isNotNull().alias("has_text"),
        link_counts(F.col("text"), F.col("page_title")).alias("n_links"),
    )
    return per_rev.groupBy("source_file").agg(
        F.count_distinct("page_id").cast("bigint").alias("pages"),
        F.count(F.lit(1)).cast("bigint").alias("revisions"),
        F.count_if("has_text").cast("bigint").alias("revisions_with_text"),
        F.sum("n_links").cast("bigint").alias("links"),
    )


def link_extraction_stats(spark: SparkSession, root: str) -> DataFrame:
    return build_link_extraction_stats(revisions(spark, root))


def build_link_target_titles(links: DataFrame) -> DataFrame:
    """Spellings of each normalized link target and how many links use them."""
    return links.groupBy("wiki", normalize_title("link").alias("title"), "link").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def link_target_titles(spark: SparkSession, root: str) -> DataFrame:
    return build_link_target_titles(build_raw_link_history(revisions(spark, root)))


# ---------------------------------------------------------------------------
# Revision current at each snapshot date

def build_revisions_as_of(revs: DataFrame, first: int = FIRST_SNAPSHOT_YEAR, last: int = LAST_SNAPSHOT_YEAR) -> DataFrame:
    """Per page and snapshot date, the latest revision at or before 00:00 UTC.

    Each revision falls in the bucket of the first snapshot date at or after
    it; the latest revision per (page, bucket) is a partial aggregate, so a
    page with a huge history is combined map-side, never sorted in one task.
    Dates without a revision of their own inherit the previous bucket's
    winner over a spine of at most (last - first + 1) dates per page.
    """
    ts = F.col("revision_timestamp")
    year = F.year(ts)
    cut = F.make_timestamp(year, F.lit(SNAPSHOT_MONTH), F.lit(SNAPSHOT_DAY), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    bucket_year = F.greatest(F.when(ts <= cut, year).otherwise(year + 1), F.lit(first))
    b = revs.select(
        "wiki", "page_id", "page_title", "revision_id", "revision_parent_id", "revision_timestamp",
        bucket_year.alias("y"),
    ).filter(F.col("y") <= last)
    winners = b.groupBy("wiki", "page_id", "y").agg(
        F.max_by(
            F.struct("page_title", "revision_id", "revision_parent_id", "revision_timestamp"),
            F.struct("revision_timestamp", "revision_id"),
        ).alias("w")
    )
    spine = winners.groupBy("wiki", "page_id").agg(F.min("y").alias("y0")).select(
        "wiki", "page_id", F.explode(F.sequence("y0", F.lit(last))).alias("y")
    )
    w = Window.partitionBy("wiki", "page_id").orderBy("y").rowsBetween(Window.unboundedPreceding, 0)
    filled = spine.join(winners, ["wiki", "page_id", "y"], "left").withColumn(
        "w", F.last("w", ignorenulls=True).over(w)
    )
    return filled.select(
        "wiki",
        F.make_date("y", F.lit(SNAPSHOT_MONTH), F.lit(SNAPSHOT_DAY)).alias("snapshot_date"),
        "page_id", "w.page_title", "w.revision_id", "w.revision_parent_id", "w.revision_timestamp",
    )


def revisions_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The revision current at 1 May of each year, per page."""
    return build_revisions_as_of(revisions(spark, root))


def build_yearly_link_snapshots(revs: DataFrame, as_of: DataFrame | None = None) -> DataFrame:
    """Links of each page's current revision at each date, flagged active
    when the normalized target is the normalized title of a page present then.

    Links are read where the texts are, and only links are shuffled.  Marks of
    fixed size tell which revisions may be current at some date; the join on
    revision_id drops the links of the few others.
    """
    as_of = build_revisions_as_of(revs) if as_of is None else as_of
    chosen = as_of.select("wiki", "snapshot_date", "page_id", "revision_id")
    texts = probable(revs.select("revision_id", "page_title", "text"), chosen, "revision_id")
    links = explode_links(texts, ["revision_id", "page_title"])
    snap = chosen.join(links, "revision_id")
    present = as_of.select("wiki", "snapshot_date", normalize_title("page_title").alias("_t")).distinct().withColumn(
        "is_active", F.lit(True)
    )
    flagged = snap.withColumn("_t", normalize_title("link")).join(present, ["wiki", "snapshot_date", "_t"], "left")
    return flagged.select(
        "wiki", "snapshot_date", "page_id", "page_title", "revision_id", *LINK_FIELDS,
        F.coalesce("is_active", F.lit(False)).alias("is_active"),
    )


def yearly_link_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return build_yearly_link_snapshots(revisions(spark, root))


# ---------------------------------------------------------------------------
# Snapshot graphs

GRAPH = ["wiki", "snapshot_date"]


def snapshot_graph(revs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of every snapshot: pages present, distinct active links
    resolved to every page whose normalized title equals the link."""
    # Pages x dates: stored once for the nodes, the titles and the snapshot links.
    ensure_checkpoint_dir(revs.sparkSession)
    as_of = build_revisions_as_of(revs).checkpoint()
    snaps = build_yearly_link_snapshots(revs, as_of)
    nodes = as_of.select(*GRAPH, "page_id")
    titles = as_of.select(*GRAPH, F.col("page_id").alias("dst"), normalize_title("page_title").alias("_t"))
    active = snaps.filter("is_active").select(*GRAPH, F.col("page_id").alias("src"), normalize_title("link").alias("_t")).distinct()
    edges = active.join(titles, [*GRAPH, "_t"]).select(*GRAPH, "src", "dst").distinct()
    return nodes, edges


def build_link_graph_degrees(revs: DataFrame) -> DataFrame:
    """Links leaving and reaching each page.  An edge gives a row to both its
    ends, so edges are made and grouped once for both counts."""
    nodes, edges = snapshot_graph(revs)
    ends = edges.select(*GRAPH, F.stack(
        F.lit(2), F.col("src"), F.lit(1), F.lit(0), F.col("dst"), F.lit(0), F.lit(1)
    ).alias("page_id", "out_degree", "in_degree"))
    degrees = ends.groupBy(*GRAPH, "page_id").agg(F.sum("out_degree").alias("out_degree"), F.sum("in_degree").alias("in_degree"))
    return nodes.join(degrees, [*GRAPH, "page_id"], "left").select(
        *GRAPH, "page_id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def link_graph_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Out- and in-degree of every page in each yearly link snapshot."""
    return build_link_graph_degrees(revisions(spark, root))


def build_link_reciprocity(revs: DataFrame) -> DataFrame:
    """Per snapshot graph: links between distinct pages, how many of them are
    answered by a link back, and that share (null for a graph without such
    links).  A semi-join on the reversed pair finds the answered links; the
    pair is the join key, so a much-linked page does not make a hot key."""
    nodes, edges = snapshot_graph(revs)
    e = edges.filter(F.col("src") != F.col("dst"))
    back = e.select(*GRAPH, F.col("dst").alias("src"), F.col("src").alias("dst"))
    answered = e.join(back, [*GRAPH, "src", "dst"], "left_semi").withColumn("answered", F.lit(1))
    counts = e.groupBy(*GRAPH).agg(F.count(F.lit(1)).cast("bigint").alias("links")).join(
        answered.groupBy(*GRAPH).agg(F.count(F.lit(1)).cast("bigint").alias("reciprocal_links")), GRAPH, "left"
    )
    graphs = nodes.select(*GRAPH).distinct()
    out = graphs.join(counts, GRAPH, "left").select(
        *GRAPH,
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("reciprocal_links", F.lit(0)).cast("bigint").alias("reciprocal_links"),
    )
    return out.withColumn(
        "reciprocity", F.when(F.col("links") > 0, F.col("reciprocal_links") / F.col("links"))
    )


def link_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Share of links between distinct pages answered by a link back, per yearly snapshot."""
    return build_link_reciprocity(revisions(spark, root))


def build_link_pagerank(revs: DataFrame, tol: float = 1e-6) -> DataFrame:
    nodes, edges = snapshot_graph(revs)
    return pagerank(nodes, edges, GRAPH, tol=tol)


def link_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank (damping 0.85) of each page in each snapshot graph."""
    return build_link_pagerank(revisions(spark, root))


def build_link_components(revs: DataFrame) -> DataFrame:
    nodes, edges = snapshot_graph(revs)
    return connected_components(nodes, edges, GRAPH)


def link_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected components of each snapshot graph, by smallest page id."""
    return build_link_components(revisions(spark, root))


def build_link_churn(revs: DataFrame) -> DataFrame:
    """Links added, removed and kept per page between consecutive snapshots.

    Each page's distinct normalized links at a date are also emitted under
    the page's next date; one group-by per (page, date, link) then tells
    current from previous membership, with no join of link sets.
    """
    as_of = build_revisions_as_of(revs)
    w = Window.partitionBy("wiki", "page_id").orderBy("snapshot_date")
    dates = as_of.select(
        "wiki", "page_id", "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )
    sets = build_yearly_link_snapshots(revs, as_of).select(
        "wiki", "page_id", "snapshot_date", normalize_title("link").alias("t")
    ).distinct()
    with_next = sets.join(dates.select("wiki", "page_id", "snapshot_date", "next_date"), ["wiki", "page_id", "snapshot_date"])
    tagged = with_next.select("wiki", "page_id", "snapshot_date", "t", F.lit(1).alias("cur"), F.lit(0).alias("prev")).unionByName(
        with_next.filter(F.col("next_date").isNotNull()).select(
            "wiki", "page_id", F.col("next_date").alias("snapshot_date"), "t", F.lit(0).alias("cur"), F.lit(1).alias("prev")
        )
    )
    per_link = tagged.groupBy("wiki", "page_id", "snapshot_date", "t").agg(F.max("cur").alias("c"), F.max("prev").alias("p"))
    counts = per_link.groupBy("wiki", "page_id", "snapshot_date").agg(
        F.sum(F.col("c") * (1 - F.col("p"))).alias("added"),
        F.sum(F.col("p") * (1 - F.col("c"))).alias("removed"),
        F.sum(F.col("c") * F.col("p")).alias("kept"),
    )
    base = dates.filter(F.col("prev_date").isNotNull()).select("wiki", "page_id", "snapshot_date")
    return base.join(counts, ["wiki", "page_id", "snapshot_date"], "left").select(
        "wiki", "page_id", "snapshot_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "kept")],
    )


def link_churn(spark: SparkSession, root: str) -> DataFrame:
    return build_link_churn(revisions(spark, root))


# ---------------------------------------------------------------------------
# Editing activity

def build_editor_activity(revs: DataFrame) -> DataFrame:
    return revs.groupBy("wiki", F.year("revision_timestamp").alias("year"), "user_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("edits"),
        F.count_distinct("user_username").cast("bigint").alias("editors"),
        F.count_distinct("page_id").cast("bigint").alias("pages"),
        F.count_if("revision_minor").cast("bigint").alias("minor_edits"),
    ).withColumn("year", F.col("year").cast("int"))


def editor_activity(spark: SparkSession, root: str) -> DataFrame:
    """Edits, distinct editors and pages per wiki, year and user type."""
    return build_editor_activity(revisions(spark, root))


def build_most_edited_pages(revs: DataFrame, n: int = 10) -> DataFrame:
    per_page = revs.groupBy("wiki", F.year("revision_timestamp").cast("int").alias("year"), "page_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("edits"),
        F.count_distinct("user_username").cast("bigint").alias("editors"),
        F.max_by("page_title", F.struct("revision_timestamp", "revision_id")).alias("page_title"),
    )
    ranked = top_n(per_page, ["wiki", "year"], [F.col("edits").desc(), F.col("page_id").asc()], n, salt_on=["page_id"])
    return ranked.select("wiki", "year", F.col("rank").cast("int").alias("rank"), "page_id", "page_title", "edits", "editors")


def most_edited_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ten most edited pages per wiki and year, with their distinct editors."""
    return build_most_edited_pages(revisions(spark, root))


def build_identity_reverts(revs: DataFrame) -> DataFrame:
    """Revisions whose text restores an earlier version of the same page.

    A revision is an identity revert when an earlier revision of its page
    (by timestamp, then id) has exactly the same text and its parent
    revision's text differs, so saving an unchanged page does not count.
    ``reverted_to_revision_id`` is the first revision with that text.

    Texts are compared by their SHA-256.  The first revision of each
    (page, text) is a grouped minimum, and the parent's text is found by a
    join on the parent id, so no window runs over a page's whole history and
    a page with a very long history is spread over many tasks.
    """
    r = revs.filter(F.col("text").isNotNull()).select(
        "wiki", "page_id", "revision_id", "revision_parent_id", "revision_timestamp", "user_username",
        F.sha2("text", 256).alias("h"),
    )
    order = F.struct("revision_timestamp", "revision_id")
    first = r.groupBy("wiki", "page_id", "h").agg(
        F.min(order).alias("first"), F.min_by("revision_id", order).alias("reverted_to_revision_id")
    )
    parents = r.select("wiki", F.col("revision_id").alias("revision_parent_id"), F.col("h").alias("parent_h"))
    return (
        r.join(first, ["wiki", "page_id", "h"])
        .filter(order > F.col("first"))
        .join(parents, ["wiki", "revision_parent_id"])
        .filter(F.col("parent_h") != F.col("h"))
        .select("wiki", "page_id", "revision_id", "revision_timestamp", "user_username", "reverted_to_revision_id")
    )


def identity_reverts(spark: SparkSession, root: str) -> DataFrame:
    """Revisions that restore an earlier text of their page, with the revision restored."""
    return build_identity_reverts(revisions(spark, root))


def build_approx_distinct_editors(revs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct editors per wiki and month with HyperLogLog++ sketches, which
    merge across tasks in constant memory per group."""
    return revs.groupBy("wiki", F.date_format("revision_timestamp", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("user_username", rsd).cast("bigint").alias("editors"),
        F.count(F.lit(1)).cast("bigint").alias("edits"),
    )


def approx_distinct_editors(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_distinct_editors(revisions(spark, root))
