"""Exact similarity join of documents by their word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold. The
join finds every link, yet writes neither all pairs of a group of near copies nor the shingles of
all documents:

1. Equal sets fall into one class, which is compared once.
2. A set can only be linked if most of its shingles occur in other sets too. Counting a fixed third
   of all shingles (chosen by hash, the same ones in every document) rules out nearly all sets.
3. The others are grouped by the rarest shingles of their sets: two linked sets always share one
   within the rarest 1 - threshold of either, and index positions behind that are skipped. Passages
   that many documents share are common, so they hardly ever bring texts together that differ.
4. Each group is joined over an inverted index. The overlaps of a set with all others are derived
   from those of a highly similar set before it: only the index lists of the shingles in which the
   two differ are read. Blocks of positions whose set sizes rule out a link are skipped.

A group is dealt out in blocks of bounded size, so tasks stay small when a third of all documents
are near copies of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from ..operators.graph import component_labels
from .tasks import keeps_columns, map_rows, probable, stored, without
from .words import SHINGLE_WORDS, mix, shingle_set

PERCENT = 75
#: Shingles in a block of a group; a task joins two blocks at most.
BLOCK_SHINGLES = 2_000_000
#: Share of all hash values whose shingles are counted in step 2, as a divisor.
COUNTED = 3


def _profile(text: str | None, size: int) -> tuple[int, int, int, np.ndarray]:
    """Size of the text's set, a 128-bit fingerprint of it, and those of its shingles that step 2 counts."""
    found = shingle_set(text, size)
    mixed = mix(found)
    low, high = np.add.reduce(mixed), np.bitwise_xor.reduce(mixed)
    counted = found[: np.searchsorted(found, np.uint64(2**64 // COUNTED))].view(np.int64)
    return len(found), int(low.astype(np.int64)), int(np.uint64(high).astype(np.int64)), counted


def _set_row(doc: int, text: str, size: int) -> tuple[int, int, np.ndarray]:
    """A document's set with the first half of its fingerprint."""
    found = shingle_set(text, size)
    return doc, int(np.add.reduce(mix(found)).astype(np.int64)), found.view(np.int64)


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, doc): the rarest shingles of each set, among which two linked sets share one.

    Shingles that no other set has need not be returned; a set with too many of them has none left.
    """
    owned = sets.select(F.explode("shingles").alias("shingle"), "doc")
    counts = owned.groupBy("shingle").count().filter("count > 1")
    shared = owned.join(counts, "shingle").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
    rarest = shared.join(sets.select("doc", "n"), "doc").withColumn("first", F.expr(f"size(shared) + 1 - cast(({percent} * n + 99) div 100 as int)"))
    return rarest.filter("first > 0").select(F.explode(F.slice("shared", F.lit(1), F.col("first"))).alias("s"), "doc").select("s.shingle", "doc")


def overlaps_within(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among sets: for each, a set of the same component, and its number of linked copies.

    With `side`, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    peer, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    # No link spans a place where the sizes rise too much, so each run of sizes stands alone.
    grown = np.flatnonzero(100 * sizes[order][:-1] < percent * sizes[order][1:]) + 1
    for run in np.split(order, grown):
        if len(run) > 1:
            label, found = _run_overlaps([sets[i] for i in run], copies[run], None if side is None else side[run], percent)
            peer[run], links[run] = run[label], found
    return peer, links


def _run_overlaps(sets, copies, side, percent):
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    ends = np.append(starts[1:], len(every))
    shared = ends - starts > 1
    starts, ends = starts[shared], ends[shared]
    lists = [owner[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    token = np.repeat(np.arange(len(lists)), ends - starts)
    member = np.concatenate(lists) if lists else np.zeros(0, np.int64)
    by_set = np.argsort(member, kind="stable")
    tokens = np.split(token[by_set], np.cumsum(np.bincount(member, minlength=n))[:-1])

    def counted(of: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([lists[t] for t in of.tolist()]), minlength=n) if len(of) else np.zeros(n, np.int64)

    label, links, waiting = np.arange(n), np.zeros(n, np.int64), np.ones(n, bool)
    held, overlap, last, at = np.zeros(len(lists), bool), np.zeros(n, np.int64), tokens[0][:0], 0
    for _ in range(n):
        own = tokens[at]
        added = own[~held[own]]
        held[last] = False
        held[own] = True
        gone = last[~held[last]]
        if len(added) + len(gone) < len(own):  # similar to the set before: derive from its overlaps
            overlap = overlap + counted(added) - counted(gone)
        else:
            overlap = counted(own)
        linked = 100 * overlap >= percent * (sizes + sizes[at] - overlap)
        linked[at] = False
        if side is not None:
            linked &= side != side[at]
        if linked.any():
            links[at] = copies[linked].sum()
            linked[at] = True
            merged = np.unique(label[linked])
            if len(merged) > 1:
                label[np.isin(label, merged)] = merged[0]
        last, waiting[at] = own, False
        at = int(np.where(waiting, overlap, -1).argmax())  # the most similar set that is left
    return label, links


def _join_block(percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        first, second = key[1].as_py(), key[2].as_py()
        docs = table.column("doc").to_numpy()
        sets = [found.values.to_numpy().view(np.uint64) for found in table.column("shingles")]
        side = None if first == second else table.column("own").to_numpy()
        peer, links = overlaps_within(sets, table.column("copies").to_numpy(), side, percent)
        smallest = np.full(len(docs), np.iinfo(np.int64).max)
        np.minimum.at(smallest, peer, docs)
        return pa.table({"u": docs, "v": smallest[peer], "links": links})

    return run


def similar_documents(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of `documents` (doc_id, text): doc_id, n_shingles, component_id, n_links.

    Words are what blanks separate, with A-Z in lower case; a set holds the distinct shingles of
    `size` words, or the whole text as one if it is shorter. Documents are linked when the
    intersection of their sets is at least `percent` % of the union. component_id is the smallest
    doc_id that links lead to, n_links the number of other rows linked directly. A document without
    words (null, empty, blank) has no links and is its own component. Rows without a doc_id are
    linked with nothing and have no component. Rows that share a doc_id may share a component even if
    their texts differ. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text")
    profile = stored(
        map_rows(texts, lambda doc, text: (doc, *_profile(text, size)), "doc long, n long, low long, high long, counted array<long>")
    )
    named = profile.filter("n > 0 and doc is not null")
    classes = stored(named.groupBy("n", "low", "high").agg(F.min("doc").alias("u"), F.count(F.lit(1)).alias("copies")))

    shingles = named.select(F.explode("counted").alias("shingle"), "low")
    alone = (
        shingles.groupBy("shingle").agg(F.min("low").alias("low"), F.max("low").alias("other"))
        .filter("low = other").groupBy("low").agg(F.count(F.lit(1)).alias("alone"))
    )
    open_sets = stored(
        classes.join(alone, "low", "left").filter(100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n"))
        .select(F.col("u").alias("doc"), "low", "n", "copies")
    )
    sets = map_rows(probable(texts, open_sets, "doc"), lambda doc, text: _set_row(doc, text, size), "doc long, low long, shingles array<long>")
    sets = stored(sets.join(open_sets, ["doc", "low"]).dropDuplicates(["doc", "low"]))

    first = stored(_rarest_shingles(sets, percent))
    leaders = first.groupBy("shingle").agg(F.min("doc").alias("leader"), F.max("doc").alias("other")).filter("leader < other")
    near = first.join(leaders, "shingle").select(F.col("doc").alias("u"), F.col("leader").alias("v")).filter("u != v").distinct()
    group = component_labels(near).withColumnRenamed("a", "doc")
    group = stored(group.unionByName(group.select(F.col("component").alias("doc"), "component").distinct()))

    members = sets.join(group, "doc")
    blocks = sets.select("doc", "n").join(group, "doc").groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = (
        members.join(blocks, "component")
        .withColumn("own", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
        .select("component", "first", "second", "doc", "shingles", "copies", "own")
        .repartition("component", "first", "second")  # else the joins above leave all blocks of a group in one task
    )
    found = stored(members.groupBy("component", "first", "second").applyInArrow(_join_block(percent), "u long, v long, links long"))
    links = found.groupBy("u").agg(F.sum("links").alias("links"))
    labels = component_labels(found.filter("u != v").select("u", "v")).withColumnRenamed("a", "u")

    answers = classes.join(links, "u", "left").join(labels, "u", "left").select(
        "n", "low", "high", F.coalesce("component", "u").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return profile.join(answers, ["n", "low", "high"], "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
        F.when(F.col("doc").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )


@keeps_columns
def without_near_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of linked documents, and all rows that are linked with nothing.

    Each row is a document of its own, also if rows share a doc_id or have none; of repeated rows one
    stays. It is the first row of the group in the order of the table's files. Null and wordless
    texts all stay.
    """
    rows = documents.withColumn("row", F.monotonically_increasing_id())
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "text"))
    return without(rows, groups.filter("component_id != doc_id").select(F.col("doc_id").alias("row")), "row").drop("row")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copy documents in the documents table."""
    return similar_documents(read_table(spark, root, "documents"))
