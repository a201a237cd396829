"""The temporal link graph: when each page linked to each target.

A page's revisions are numbered in time. Every revision is compared with the
one before it, so what follows handles only the changes, not all links of all
revisions; a change that adds a link and the next one that removes it bound a
lifetime.  Pages with very long histories are numbered, compared and paired by
many tasks: no step collects or sorts a page in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_title
from ..operators.ordering import number_within
from ..operators.wikitext import links_array
from .links import revisions

PAGE = ["wiki", "page_id"]


def _link_changes(revs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes, lengths): each revision that gained or lost a target, and the
    number of revisions of each page."""
    known = revs.filter(F.col("text").isNotNull())
    numbered = number_within(
        known.select(*PAGE, "revision_timestamp", "revision_id"), PAGE, ["revision_timestamp", "revision_id"], "nth"
    )
    targets = F.array_distinct(F.transform(links_array(F.col("text"), F.col("page_title"))["link"], normalize_title))
    linked = known.select("revision_id", targets.alias("targets")).join(numbered, "revision_id")
    # Each revision meets its predecessor: once as itself, once as what the next one is compared with.
    this = F.struct("revision_id", "revision_timestamp", "targets")
    roles = F.explode(F.array(
        F.struct(F.col("nth"), this.alias("this"), F.lit(None).cast("array<string>").alias("before")),
        F.struct((F.col("nth") + 1).alias("nth"), F.lit(None).alias("this"), F.col("targets").alias("before")),
    ))
    pairs = linked.select(*PAGE, roles.alias("r")).select(*PAGE, "r.*").groupBy(*PAGE, "nth").agg(
        F.max("this").alias("this"), F.max("before").alias("before")
    ).filter(F.col("this").isNotNull())
    before = F.coalesce("before", F.array().cast("array<string>"))
    changed = F.concat(F.array_except("this.targets", before), F.array_except(before, "this.targets"))
    changes = pairs.select(
        *PAGE, "nth", F.col("this.revision_id").alias("revision_id"), F.col("this.revision_timestamp").alias("at"),
        F.explode(changed).alias("target"),
    )
    return changes, numbered.groupBy(*PAGE).agg(F.max("nth").alias("length"))


def build_link_lifetimes(revs: DataFrame) -> DataFrame:
    """One row per period in which a page linked to a target.

    A period runs over the page's revisions in order of time, then id; those
    without text are left out, since their links are unknown.  It starts with
    the revision that added the link and ends before the one that removed it,
    which is null for links that still stand.  Changes of a link alternate
    between adding and removing it, so the odd ones start a period.
    """
    changes, lengths = _link_changes(revs)
    turns = number_within(changes, [*PAGE, "target"], ["nth"], "turn")
    added = F.col("turn") % 2 == 1
    value = F.struct("nth", "revision_id", "at")
    periods = turns.groupBy(*PAGE, "target", F.expr("(turn + 1) div 2").alias("period")).agg(
        F.max(F.when(added, value)).alias("a"), F.max(F.when(~added, value)).alias("b")
    )
    return periods.join(lengths, PAGE).select(
        *PAGE, "target",
        F.col("a.revision_id").alias("added_revision_id"), F.col("a.at").alias("added_at"),
        F.col("b.revision_id").alias("removed_revision_id"), F.col("b.at").alias("removed_at"),
        (F.coalesce("b.nth", F.col("length") + 1) - F.col("a.nth")).alias("revisions"),
    )


def link_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a page linked to a target, over the full revision history."""
    return build_link_lifetimes(revisions(spark, root))
