"""Who wrote what still stands on a page.

Lines are compared by digest, so what is grouped is small however long the
texts are, and a page's history is never collected or sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from ..operators.ordering import latest_by

PAGE = ["wiki", "page_id"]


def _lines(text: str = "text") -> Column:
    """The lines of a text without blanks at their ends; empty ones are left out."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.filter(trimmed, lambda line: line != "")


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line.cast("binary")))


def build_page_authorship(revs: DataFrame) -> DataFrame:
    """Lines and characters of each page's current text by the editor who first added them.

    The latest revision with a text holds the current one. A line belongs to
    the first revision that has an equal line, so restoring a removed text
    does not change its author. Repeated lines count each time.
    """
    known = revs.filter(F.col("text").isNotNull())
    current = latest_by(known, PAGE, ["revision_timestamp", "revision_id"], ["revision_id"])
    texts = known.select(*PAGE, "revision_id", "text").join(current, [*PAGE, "revision_id"], "left_semi")
    standing = texts.select(*PAGE, F.explode(_lines()).alias("line")).groupBy(*PAGE, _digest(F.col("line")).alias("digest")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.char_length("line")).alias("characters")
    )
    editor = F.struct("revision_timestamp", "revision_id", "user_type", "user_username")
    first = known.select(*PAGE, editor.alias("by"), F.explode(F.array_distinct(F.transform(_lines(), _digest))).alias("digest")).groupBy(
        *PAGE, "digest"
    ).agg(F.min("by").alias("by"))
    credited = standing.join(first, [*PAGE, "digest"]).groupBy(*PAGE, "by.user_type", "by.user_username").agg(
        F.sum("lines").alias("lines"), F.sum("characters").alias("characters")
    )
    whole = standing.groupBy(*PAGE).agg(F.sum("characters").alias("whole"))
    return credited.join(whole, PAGE).select(
        *PAGE, "user_type", "user_username", "lines", "characters", (F.col("characters") / F.col("whole")).alias("share")
    )


def page_authorship(spark: SparkSession, root: str) -> DataFrame:
    """Who first added the lines of each page's current text."""
    return build_page_authorship(read_table(spark, root, "wiki_histories"))
