"""Finding and removing benchmark passages in training documents.

The benchmark's windows of words are hashed into a set that every task receives. One pass over the
documents looks up each window of their words, checks the hits word by word, and marks the words
that they cover. The set goes out in blocks of bounded size; a benchmark beyond one block adds a pass over
the documents for each, but these are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from .tasks import flat_map_rows, keeps_columns, map_rows, stored
from .words import FOLD_PUNCTUATION, window_hashes, word_hashes

WINDOW_WORDS = 13
#: Windows in a block of the broadcast set: about 30 MB.
BLOCK_WINDOWS = 200_000
#: A document is contaminated if at least one in so many of its words lies in a benchmark window.
ONE_IN = 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class WindowSet:
    """Distinct benchmark windows by length, each with its words and the items that have it."""

    def __init__(self, items: list[list[str]], windows: list[list[int]]):
        self.by_length = {}
        for length in sorted({len(w) for w in windows}):
            chosen = [k for k, w in enumerate(windows) if len(w) == length]
            words = np.array([windows[k] for k in chosen], np.int64).astype(np.uint64).reshape(-1, length)
            hashes = np.array([window_hashes(row, length)[0] for row in words])
            order = np.argsort(hashes, kind="stable")
            quick = np.zeros(1 << 20, bool)
            quick[hashes & np.uint64(len(quick) - 1)] = True
            self.by_length[length] = quick, hashes[order], words[order], [items[chosen[k]] for k in order]

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, length, items) of every occurrence of a window."""
        for length, (quick, hashes, known, items) in self.by_length.items():
            if len(words) < length:
                continue
            own = window_hashes(words, length)
            for at in np.flatnonzero(quick[own & np.uint64(len(quick) - 1)]).tolist():
                for k in range(np.searchsorted(hashes, own[at]), np.searchsorted(hashes, own[at], "right")):
                    if np.array_equal(known[k], words[at : at + length]):
                        yield at, length, items[k]


def _windows(item: str, text: str | None, size: int) -> Iterator[tuple[str, list[int]]]:
    words = word_hashes(text, FOLD_PUNCTUATION).astype(np.int64)
    size = min(size, len(words))
    return ((item, words[at : at + size].tolist()) for at in range(len(words) - size + 1 if size else 0))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block: int = BLOCK_WINDOWS) -> DataFrame:
    """The rows of `documents` with n_words, hits (array of first word, length) and items added.

    `benchmark` has item_id and text. Words are runs of letters, digits and non-ASCII characters,
    with A-Z in lower case. A window is `size` consecutive words of an item, or the whole item if it
    is shorter. A null text has no words; an item without an id is named by the empty string.
    """
    spark = documents.sparkSession
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    windows = stored(flat_map_rows(named, lambda item, text: _windows(item, text, size), "item string, words array<long>").groupBy("words").agg(F.collect_set("item").alias("items")))
    blocks = max(1, -(-windows.count() // block))
    none = {"n_words": "int", "hits": "array<struct<at:int,length:int>>", "items": "array<string>"}
    found = documents.select("*", *(F.expr(f"cast({'array()' if 'array' in kind else 0} as {kind})").alias(name) for name, kind in none.items()))
    place = documents.columns.index("text")
    for k in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).collect()
        known = spark.sparkContext.broadcast(WindowSet([r["items"] for r in rows], [r.words for r in rows]))

        def scan(*row, known=known):
            words = word_hashes(row[place], FOLD_PUNCTUATION)
            new = list(known.value.find(words))
            hits = [*row[-2], *({"at": at, "length": length} for at, length, _ in new)]
            return *row[:-3], len(words), hits, sorted({*row[-1], *(item for *_, items in new for item in items)})

        found = map_rows(found, scan, found.schema)
        if k < blocks - 1:
            found = stored(found)  # so that no task holds more than one block
    return found


def n_hit_words(hits: list[dict]) -> set[int]:
    """Places of the words that any hit covers."""
    return {place for hit in hits for place in range(hit["at"], hit["at"] + hit["length"])}


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row for each row of `documents`: doc_id, n_words, n_hit, items (sorted), contaminated."""
    found = benchmark_hits(documents.select(F.col("doc_id").cast("long"), "text"), benchmark, size)
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda hit: F.sequence(hit.at, hit.at + hit.length - 1))))
    return (
        found.select("doc_id", F.col("n_words").cast("long"), F.size(covered).cast("long").alias("n_hit"), "items")
        .withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words")))
    )


def cut_words(text: str, covered: set[int]) -> str:
    """The text without the covered words and what stands between two of them."""
    kept, at, before = [], 0, -2
    for place, word in enumerate(WORD.finditer(text)):
        if place in covered:
            if before != place - 1:
                kept.append(text[at : word.start()])
            at, before = word.end(), place
    return "".join(kept) + text[at:]


@keeps_columns
def decontaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents that aren't contaminated, without the few benchmark passages they hold.

    The columns stay as they are, whatever their names; n_chars, where it exists, follows the text.
    Null and wordless texts stay, and of repeated rows each is judged.
    """
    place = documents.columns.index("text")
    found = benchmark_hits(documents, benchmark, size)

    def clean(*row):
        covered = n_hit_words(row[-2])
        if covered and ONE_IN * len(covered) >= row[-3]:
            return ()
        return ((*row[:place], cut_words(row[place], covered) if covered else row[place], *row[place + 1 : -3]),)

    kept = flat_map_rows(found, clean, documents.schema)
    return kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else kept


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from the benchmark."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
