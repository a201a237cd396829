"""The yearly link graph with redirects followed to the pages they lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_title
from ..lake import read_table
from ..operators.wikitext import WIKILINK, links_array, without_comments
from ..session import ensure_checkpoint_dir
from .links import GRAPH, build_revisions_as_of

# The words that open a redirect page in English, Italian and German wikis.
REDIRECT = rf"(?i)\A\s*#(?:REDIRECT|RINVIA|WEITERLEITUNG)\s*:?\s*(?={WIKILINK})"


def _redirect_title(links: Column) -> Column:
    """The title that a redirect page leads to; null for other pages."""
    return F.when(without_comments(F.col("text")).rlike(REDIRECT), normalize_title(F.try_element_at(links, F.lit(1))["link"]))


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """Where each redirect ends: (GRAPH, page_id, target_page_id).

    ``redirects`` are (GRAPH, page_id, next, open); ``open`` tells that ``next``
    is a redirect itself. Each round doubles the reach of all open ones, so long
    chains take few rounds. If a round closes none, those left go in circles;
    they end nowhere, as do redirects to missing pages.
    """
    ensure_checkpoint_dir(redirects.sparkSession)
    hops = redirects.checkpoint()
    left = hops.filter("open").count()
    while left:
        onward = hops.select(*GRAPH, F.col("page_id").alias("next"), F.col("next").alias("then"), F.col("open").alias("more"))
        moved = hops.filter("open").join(onward, [*GRAPH, "next"]).select(*GRAPH, "page_id", F.col("then").alias("next"), F.col("more").alias("open"))
        hops = hops.filter("not open").unionByName(moved).checkpoint()
        before, left = left, hops.filter("open").count()
        if left == before:
            break
    return hops.filter("not open and next is not null").select(*GRAPH, "page_id", F.col("next").alias("target_page_id"))


def build_resolved_link_graph(revs: DataFrame) -> DataFrame:
    """Links between articles at each yearly snapshot, past any redirects.

    Links are counted by title before titles are looked up, so a much-linked
    page is joined once per linking page. If pages share a title, the one with
    the smallest id has it.
    """
    ensure_checkpoint_dir(revs.sparkSession)
    as_of = build_revisions_as_of(revs).select(*GRAPH, "page_id", "page_title", "revision_id").checkpoint()
    # A revision stays current for years: its text is read once.
    chosen = revs.select("revision_id", "page_title", "text").join(as_of.select("revision_id").distinct(), "revision_id", "left_semi")
    read = chosen.withColumn("links", links_array(F.col("text"), F.col("page_title"))).select(
        "revision_id", _redirect_title(F.col("links")).alias("leads_to"), F.transform("links.link", normalize_title).alias("links")
    ).checkpoint()
    pages = as_of.select(*GRAPH, "page_id", "revision_id", normalize_title("page_title").alias("title")).join(
        read.select("revision_id", "leads_to"), "revision_id"
    ).drop("revision_id")
    titles = pages.groupBy(*GRAPH, "title").agg(F.min_by(F.struct("page_id", F.col("leads_to").isNotNull().alias("redirects")), "page_id").alias("p")).select(
        *GRAPH, "title", F.col("p.page_id").alias("next"), F.col("p.redirects").alias("open")
    ).checkpoint()
    redirects = pages.filter(F.col("leads_to").isNotNull()).select(*GRAPH, "page_id", F.col("leads_to").alias("title")).join(
        titles, [*GRAPH, "title"], "left"
    ).select(*GRAPH, "page_id", "next", F.coalesce("open", F.lit(False)).alias("open"))
    ends = follow_redirects(redirects).withColumnRenamed("page_id", "next")

    per_revision = read.filter(F.col("leads_to").isNull()).select("revision_id", F.explode("links").alias("title")).groupBy("revision_id", "title").agg(
        F.count(F.lit(1)).alias("n")
    )
    linked = as_of.select(*GRAPH, "page_id", "revision_id").join(per_revision, "revision_id").join(titles, [*GRAPH, "title"])
    direct = linked.filter("not open").select(*GRAPH, "page_id", F.col("next").alias("target_page_id"), "n", F.lit(0).alias("past"))
    passed = linked.filter("open").join(ends, [*GRAPH, "next"]).select(*GRAPH, "page_id", "target_page_id", "n", F.col("n").alias("past"))
    return direct.unionByName(passed).groupBy(*GRAPH, "page_id", "target_page_id").agg(
        F.sum("n").alias("links"), F.sum("past").alias("redirected")
    )


def resolved_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """Links between articles at each yearly snapshot, with redirects followed."""
    return build_resolved_link_graph(read_table(spark, root, "wiki_histories"))
