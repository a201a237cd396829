"""Toxicity scores from a sparse logistic regression over hashed words.

The features of a text are its distinct words, their stems (so that inflected forms share a weight),
pairs of neighbouring words and pairs with one word between them, hashed into a fixed number of buckets. Each shard of the labelled sample trains by
FTRL-proximal gradient steps: every bucket has its own learning rate, and an L1 penalty leaves most
weights at exactly zero. The averaged weights are few enough to broadcast, and one pass over the
texts scores them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from .tasks import flat_map_rows, map_rows
from .words import FOLD_PUNCTUATION, mix, sorted_distinct, word_hashes

BUCKETS = 1 << 22
#: Bound on the labelled texts that a model is trained on; those of smallest hashed id are taken.
LABELLED = 40_000
SHARDS = 8
#: Bytes of a word's stem.
STEM = 4
EPOCHS = 4
#: Learning rate and its offset, L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 4.0, 0.1
THRESHOLD = 0.3


def features(text: str | None) -> np.ndarray:
    """Buckets of the text's words, stems, neighbouring pairs and pairs over one word; bucket 0 is the bias."""
    words = word_hashes(text, FOLD_PUNCTUATION)
    pairs = [mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]) for gap in (1, 2) if len(words) > gap]
    stems = word_hashes(text, FOLD_PUNCTUATION, STEM) * np.uint64(3)
    found = np.concatenate([words, stems, *pairs]) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return np.concatenate(([0], sorted_distinct(found.astype(np.int64))))


def train(texts: list[str | None], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weight of each bucket after FTRL-proximal steps over the texts in the given order."""
    known = [features(text).astype(np.int32) for text in texts]
    z, n, weights = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(epochs):
        for at, label in zip(known, labels):
            w = weights[at]
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            seen = n[at]
            grown = seen + gradient * gradient
            moved = z[at] + gradient - (np.sqrt(grown) - np.sqrt(seen)) / ALPHA * w
            z[at], n[at] = moved, grown
            shrunk = np.sign(moved) * np.maximum(np.abs(moved) - L1, 0)
            weights[at] = -shrunk / ((BETA + np.sqrt(grown)) / ALPHA + L2)
    return weights


def _train_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("place")
    weights = train(shard.column("text").to_pylist(), shard.column("label").to_pylist())
    kept = np.flatnonzero(weights)
    return pa.table({"bucket": kept, "weight": weights[kept]})


def train_weights(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with a weight and their weights, from the texts of `labels` (doc_id, label)."""
    place = F.xxhash64("doc_id")
    sample = labels.filter("label is not null and doc_id is not null").withColumn("place", place).orderBy("place", "label").limit(labelled)
    shards = (
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .groupBy(F.pmod("place", F.lit(SHARDS)).alias("shard")).applyInArrow(_train_shard, "bucket long, weight double")
    )
    means = shards.groupBy("bucket").agg((F.sum("weight") / SHARDS).alias("weight")).toPandas().sort_values("bucket")
    return means["bucket"].to_numpy(np.int64), means["weight"].to_numpy(np.float32)


def _scorer(documents: DataFrame, labels: DataFrame, labelled: int) -> Callable[[str | None], float]:
    """A function for tasks that scores a text by weights trained now."""
    model = documents.sparkSession.sparkContext.broadcast(train_weights(documents, labels, labelled))
    table: list[np.ndarray] = []

    def score(text: str | None) -> float:
        if not table:
            buckets, weights = model.value
            table.append(np.zeros(BUCKETS, np.float32))
            table[0][buckets] = weights
        return float(1 / (1 + np.exp(-np.clip(table[0][features(text)].sum(dtype=float), -30, 30))))

    return score


def toxicity_scores(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """One row for each row of `documents` (doc_id, text): doc_id, score from 0 to 1.

    `labels` (doc_id, label 0 or 1) tells what to learn from; at most `labelled` of its texts are
    used. Only the text decides a score. A text without words (null, empty) gets the score of the
    bias alone, and so does every text when nothing is labelled. Other columns are ignored.
    """
    score = _scorer(documents, labels, labelled)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_rows(texts, lambda doc, text: (doc, score(text)), "doc_id long, score double")


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, labelled: int = LABELLED) -> DataFrame:
    """The documents, with all their columns, that `toxicity_scores` scores below the threshold.

    Documents without words stay.
    """
    score, place = _scorer(documents, labels, labelled), documents.columns.index("text")
    return flat_map_rows(documents, lambda *row: (row,) if not row[place] or score(row[place]) < threshold else (), documents.schema)


def learnable(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """The labels outside the held-out fold; a document's fold is the CRC-32 of its id."""
    return labels.filter(F.expr(f"crc32(cast(doc_id as string)) % {folds} != {held_out}")).select("doc_id", F.col(label).alias("label"))


def judged(scores: DataFrame, folds: int, held_out: int, threshold: float = THRESHOLD) -> DataFrame:
    """Scores with the held-out mark and the predicted label."""
    return scores.select(
        "doc_id", F.expr(f"crc32(cast(doc_id as string)) % {folds} = {held_out}").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of its labels."""
    labels = learnable(read_table(spark, root, "labels"), "toxic", 4, 2)
    return judged(toxicity_scores(read_table(spark, root, "documents"), labels), 4, 2)
