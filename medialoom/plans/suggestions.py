"""Links that editors could add: titles that a page names without linking to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_title
from ..llm.tasks import probable
from ..operators.wikitext import WIKILINK, links_array, without_comments
from ..session import ensure_checkpoint_dir
from .links import LAST_SNAPSHOT_YEAR, build_revisions_as_of, revisions

WORD = r"[\p{L}\p{M}\p{Nd}]+"
PAGE = ["wiki", "page_id"]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _stretches(text: str = "text") -> Column:
    """The words of a text between its links."""
    return F.transform(F.split(without_comments(F.col(text)), WIKILINK), _words)


def _runs(words: Column, size: Column) -> Column:
    """Every run of ``size`` words, joined by blanks."""
    last = F.size(words) - size + 1
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.array_join(F.slice(words, at, size), " "))


def build_missing_link_suggestions(revs: DataFrame, year: int = LAST_SNAPSHOT_YEAR) -> DataFrame:
    """Titles of other pages that a page's current text mentions but doesn't link to.

    Titles and texts meet as runs of words: for each length that titles of the
    wiki have, a text gives its runs of that length, counted per page before they
    are joined. So a mention is an equal join key, whatever stands between the
    words, and a frequent word is one row per page. Texts of older revisions and
    most runs that no title has are dropped before any of them is shuffled.
    """
    # One row per page: stored once for the titles, the current texts and the pages' own titles.
    ensure_checkpoint_dir(revs.sparkSession)
    as_of = build_revisions_as_of(revs, year, year).checkpoint()
    titles = as_of.select("wiki", normalize_title("page_title").alias("title")).distinct().withColumn("words", _words(F.col("title"))).filter(
        F.size("words") > 0
    ).select("wiki", "title", F.size("words").alias("size"), F.array_join("words", " ").alias("run"))
    # One row per wiki: a title has at most 255 bytes, so there are few lengths.
    sizes = titles.groupBy("wiki").agg(F.collect_set("size").alias("sizes"))
    current = probable(revs.select("revision_id", "text"), as_of, "revision_id").join(as_of.select(*PAGE, "page_title", "revision_id"), "revision_id").filter(F.col("text").isNotNull())
    texts = current.join(F.broadcast(sizes), "wiki").select(*PAGE, F.explode(_stretches()).alias("words"), "sizes")
    runs = texts.select(*PAGE, "words", F.explode("sizes").alias("size")).select(*PAGE, "size", F.explode(_runs(F.col("words"), F.col("size"))).alias("run"))
    counted = probable(runs, titles, "run").groupBy(*PAGE, "size", "run").agg(F.count(F.lit(1)).alias("mentions"))
    named = counted.join(titles, ["wiki", "size", "run"]).select(*PAGE, "title", "mentions")
    linked = current.select(*PAGE, F.explode(links_array(F.col("text"), F.col("page_title"))["link"]).alias("link")).select(*PAGE, normalize_title("link").alias("title"))
    own = as_of.select(*PAGE, normalize_title("page_title").alias("title"))
    return named.join(linked.unionByName(own), [*PAGE, "title"], "left_anti")


def missing_link_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Titles that each page's text names without linking to them."""
    return build_missing_link_suggestions(revisions(spark, root))
