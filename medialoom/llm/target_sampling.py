"""Drawing the documents whose words are distributed like those of a target set.

Words and word pairs fall into 10,000 buckets. A bucket's gain is the logarithm of how much more often
the target set uses it than the documents do; a document's weight is the mean gain of its features.
Adding a random number with a Gumbel distribution to each weight and taking the highest sums draws
documents without replacement, in proportion to the exponential of their weights.

Gains are whole numbers, so the sums are made bit by bit: bit i of all buckets' counts in a document
is one plane of 10,000 bits, and so is bit j of all gains. The buckets that both planes hold add
2 ** (i + j) each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from ..operators.ordering import number_within
from .tasks import map_rows, stored
from .words import FOLD_PUNCTUATION

BUCKETS = 10_000
#: Weights and random numbers count in thousandths.
UNIT = 1000
MIN_WORDS = 20
PERCENT = 25
SEED = 7


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every two words in a row."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD_PUNCTUATION).split()
    single = list(map(crc32, words))
    pairs = map(crc32, map(add, repeat(b" "), words[1:]), single)  # goes on from the first word's checksum
    return len(words), np.array([*single, *pairs], np.int64) % BUCKETS


def bucket_totals(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Features of all texts in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                totals += np.bincount(feature_buckets(value.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS, np.int64)
    totals[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> list[int]:
    """How much more often the target set uses each bucket, as a logarithm; one is added to every count."""
    s_all, t_all = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return [math.floor(UNIT * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(documents.tolist(), target.tolist())]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row i holds bit i of every value, 64 values in a number."""
    bits = np.zeros((int(values.max(initial=0)).bit_length(), -(-len(values) // 64) * 64), bool)
    for i in range(len(bits)):
        bits[i, : len(values)] = values >> i & 1
    return np.packbits(bits, axis=1).view(np.uint64)


class Gains:
    """The gains as bit planes, those of negative gains apart."""

    def __init__(self, gains: list[int]):
        values = np.array(gains, np.int64)
        parts = [(sign, bit_planes(np.maximum(sign * values, 0))) for sign in (1, -1)]
        self.planes = np.concatenate([planes for _, planes in parts])
        self.worth = [sign << j if sign > 0 else -(1 << j) for sign, planes in parts for j in range(len(planes))]

    def total(self, buckets: np.ndarray) -> int:
        """Sum of the gains of all the buckets, repeats counted."""
        total = 0
        for i, plane in enumerate(bit_planes(np.bincount(buckets, minlength=BUCKETS))):
            shared = np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64).tolist()
            total += sum(map(int.__mul__, shared, self.worth)) << i
        return total


def random_part(name: object, seed: int) -> int:
    """A Gumbel number that depends on the document's id and the seed alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'null' if name is None else name}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((drawn + 0.5) / 2**32)))


def draw_like_target(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Every document with its weight, its score, and its rank if it is drawn.

    `percent` of the documents of `min_words` words or more are drawn, rounded down: those of highest
    score, ties to the smaller doc_id. Ranks start at 1; other documents have none. Null and wordless
    texts have no features and weight 0. Rows that share a doc_id are documents of their own and share
    the random part of the score; a null doc_id counts as the word null and comes first in a tie. An
    empty target set gives gains that favour rare features. Other columns are ignored.
    """
    gains = Gains(bucket_gains(bucket_totals(documents), bucket_totals(target)))

    def weigh(name: int | None, text: str | None) -> tuple:
        n_words, buckets = feature_buckets(text)
        weight = gains.total(buckets) // len(buckets) if n_words else 0
        return name, len(buckets), weight, weight + random_part(name, seed), n_words >= min_words

    scored = stored(map_rows(
        documents.select(F.col("doc_id").cast("long"), "text"), weigh,
        "doc_id long, n_features long, weight long, score long, eligible boolean",
    ))
    drawn = scored.filter("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("n_features")]
    ranked = number_within(scored, [], order, "place")
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
