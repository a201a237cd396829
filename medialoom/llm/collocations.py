"""Phrases whose words stand together far more often than by chance, for each language.

Occurrences are kept as a table sorted by piece of text and position, one row per block of text: entry p
of a block numbers the phrase that starts at position p, and a gap follows every piece. Two phrases that
start at adjacent positions of the same piece join to one that is a word longer. The phrases of all
blocks are counted, those that are too rare leave the occurrences, and only then the next length follows.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..lake import read_table
from ..operators.ordering import top_n
from .tasks import stored, written

MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase is dropped if a longer one covers so many percent of its occurrences.
COVERED_PERCENT = 50
REPORTED = 2000
#: Words after which a block ends, at the end of a text.
BLOCK_WORDS = 1 << 20

#: Lower-cases A-Z, and makes each sign or line break that ends a piece a full stop, and a tab a space.
PIECES = bytes(46 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Words:
    """The words of one language as numbers, 0 between pieces."""

    def __init__(self):
        self.numbers = defaultdict(None, {b".": 0})
        self.numbers.default_factory = self.numbers.__len__
        self.places = array("i")

    def add(self, text: str) -> int:
        words = text.encode("utf-8", "surrogatepass").translate(PIECES).replace(b".", b" . ").split()
        self.places.extend(map(self.numbers.__getitem__, words))
        self.places.append(0)
        return len(words)


WORDS = "lang string, places binary, words array<string>, counts array<long>"


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of (lang, text) rows: the number of the word at each position (-1: none), the words, their counts."""

    def made() -> Iterator[pa.RecordBatch]:
        for lang, words in open_blocks.items():
            places, names = np.frombuffer(words.places, np.int32) - 1, [word.decode() for word in words.numbers][1:]
            counts = np.bincount(places[places >= 0], minlength=len(names))
            row = pa.array([places.tobytes()], pa.binary()), pa.array([names], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([lang]), *row], ["lang", "places", "words", "counts"])

    open_blocks, size = defaultdict(_Words), 0
    for batch in batches:
        for lang, text in zip(*batch.columns):
            size += open_blocks[lang.as_py()].add(text.as_py())
            if size >= BLOCK_WORDS:
                yield from made()
                open_blocks, size = defaultdict(_Words), 0
    yield from made()


BLOCKS = "block long, places binary, ids array<long>"


def _block(block: int, places: np.ndarray, groups: list[int], ids: pa.Array) -> pa.RecordBatch:
    """A row of the occurrences whose group is among `groups`; these are numbered anew and named by `ids`."""
    numbers = np.full(max(places.max(initial=-1), *groups) + 2, -1, np.int32)  # the last one stands for no phrase
    numbers[groups] = np.arange(len(groups))
    columns = [pa.array([block]), pa.array([numbers[places].tobytes()], pa.binary()), pa.array([ids.to_pylist()], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, ["block", "places", "ids"])


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrences of the words that were kept."""
    for batch in batches:
        for block, places, groups, ids in zip(*batch.columns):
            yield _block(block.as_py(), np.frombuffer(places.as_py(), np.int32), groups.as_py(), ids.values)


def _joined(places: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a phrase and the one that starts a word later are both there, and the pair of their numbers."""
    phrases = np.frombuffer(places, np.int32).astype(np.int64)
    starts = np.flatnonzero((phrases[:-1] >= 0) & (phrases[1:] >= 0))
    return starts, phrases[starts] << 32 | phrases[starts + 1]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each block, with their counts."""
    for batch in batches:
        for block, places, ids in zip(*batch.columns):
            pairs, counts = np.unique(_joined(places.as_py())[1], return_counts=True)
            ids = ids.values.to_numpy()
            columns = [np.full(len(pairs), block.as_py()), np.arange(len(pairs)), counts, ids[pairs >> 32], ids[pairs & 0xFFFFFFFF]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "place", "n", "first", "second"])


def _frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrences of the pairs that were kept, as phrases of their own."""
    for batch in batches:
        for block, places, groups, ids in zip(*batch.columns):
            starts, pairs = _joined(places.as_py())
            longer = np.full(len(places.as_py()) // 4, -1, np.int64)
            longer[starts] = np.unique(pairs, return_inverse=True)[1]
            yield _block(block.as_py(), longer, groups.as_py(), ids.values)


def _frequent(groups: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The groups of each block that all blocks together hold often enough: their count `a` and common `id`.

    A group has one row in a block at most, so no key is much more common than others.
    """
    same = Window.partitionBy(*keys)
    counted = groups.withColumn("row", F.monotonically_increasing_id()).withColumns(
        {"a": F.sum("n").over(same), "id": F.min("row").over(same)}
    )
    return written(counted.filter(F.col("a") >= least).select("block", "place", "id", "a", *keys, (F.col("row") == F.col("id")).alias("one")))


def _kept(blocks: DataFrame, frequent: DataFrame, only: Callable) -> DataFrame:
    """The occurrences of the frequent groups."""
    lists = frequent.groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("kept"))
    joined = blocks.select("block", "places").join(lists, "block").select("block", "places", "kept.place", "kept.id")
    return written(joined.mapInArrow(only, BLOCKS))


def _frequent_phrases(texts: DataFrame, max_words: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """(lang, n), the words of each language, and for each length (id, lang, phrase, a)."""
    blocks = written(texts.mapInArrow(_word_blocks, WORDS).withColumn("block", F.monotonically_increasing_id()))
    totals = blocks.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (n, x) -> n + x)")).alias("n"))
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    frequent = _frequent(words.select("block", "place", "lang", F.col("w.words").alias("phrase"), F.col("w.counts").alias("n")), ["lang", "phrase"], least)
    found = [frequent.filter("one").select("id", "lang", "phrase", "a")]
    for length in range(2, max_words + 1):
        blocks = _kept(blocks, frequent, _frequent_words if length == 2 else _frequent_pairs)
        pairs = blocks.mapInArrow(_pairs, "block long, place long, n long, first long, second long")
        frequent = _frequent(pairs, ["first", "second"], least)
        starts = found[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"))
        ends = found[-1].select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("end"))
        longer = frequent.filter("one").join(starts, "first").join(ends, "second")
        found.append(stored(longer.select("id", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "a")))
    return totals, found


def _part(first: str, count: str) -> str:
    return f"array_join(slice(words, {first}, {count}), ' ')"


def _scored(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Adds l, r and score of the cut of lowest score; ties go to the shorter first part."""
    cuts = candidates.withColumn("words", F.split("phrase", " ")).select(
        "lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")
    ).select("lang", "phrase", "a", "k", F.expr(_part("1", "k")).alias("left"), F.expr(_part("k + 1", "size(words)")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"1000000BD * ({exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _uncovered(candidates: DataFrame, percent: int) -> DataFrame:
    """Candidates without those that mostly occur inside a longer candidate."""
    inner = "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> {})))"
    longer = candidates.withColumn("words", F.split("phrase", " ")).filter("size(words) > 2")
    covers = longer.select("lang", F.explode(F.expr(inner.format(_part("i", "n")))).alias("phrase"), F.col("a").alias("cover"))
    most = covers.groupBy("lang", "phrase").agg(F.max("cover").alias("cover"))
    return candidates.join(most, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("cover") < percent * F.col("a"), F.lit(True))
    ).drop("cover")


def collocations(
    documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, reported: int = REPORTED
) -> DataFrame:
    """The `reported` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has 2 to `max_words` words within one piece of text; punctuation and line breaks end a
    piece, and case of A-Z doesn't count. It occurs `a` times, at least `min_count`. It is cut in two
    where a * a / (l * r) is lowest, with l and r the counts of both parts; the score is that in
    millionths. `n` counts all words of the language. Phrases that a longer one covers in half of their
    occurrences are left out. Ties go to the more frequent phrase, then the first in byte order.

    A null lang counts as und, and null texts have no words. Repeated rows count each time. Other
    columns are ignored.
    """
    texts = documents.filter("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    totals, found = _frequent_phrases(texts, max_words, min_count)
    candidates = reduce(DataFrame.unionByName, found[1:])
    frequent = found[0].unionByName(candidates)
    ranked = top_n(
        _scored(_uncovered(candidates, COVERED_PERCENT), frequent), ["lang"],
        [F.desc("score"), F.desc("a"), F.asc("phrase")], reported, salt_on=["phrase"],
    )
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language's documents."""
    return collocations(read_table(spark, root, "documents"))
