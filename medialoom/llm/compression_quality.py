"""Quality scores from compression with a dictionary of good and one of bad text.

A text that resembles good text compresses better with a dictionary of such text. Each text is
compressed piece by piece with both dictionaries; the normalised difference of the two sizes, and
how far the text compresses at all (repetition does so best), become a probability by a logistic
fit on other labelled texts.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from .tasks import map_rows
from .toxicity import judged, learnable

#: Bound on the labelled texts that give an excerpt to each dictionary, and the excerpt's characters.
EXCERPTS, EXCERPT_CHARS = 2_000, 2_000
#: Bound on the labelled texts that the probabilities are fitted on.
CALIBRATED = 8_000
DICTIONARY_BYTES = 32 << 10
PIECE_BYTES = 300
LEVEL = 3
#: A fit that has not settled after so many steps is an error.
STEPS = 200


def dictionary(excerpts: list[str]) -> bytes:
    """What the excerpts have in common; with too few of them, the excerpts themselves."""
    samples = [text.encode("utf-8", "surrogatepass") for text in excerpts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


class Compressors:
    """The two dictionaries, made ready once in each process."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries, self.ready = (good, bad), None

    def __reduce__(self):
        return Compressors, self.dictionaries

    def __call__(self, text: str | None) -> tuple[float, float]:
        """(bad size - good size) / larger size, and smaller size / own size; 0 and 1 for no text."""
        if self.ready is None:
            self.ready = []
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(content)
                known.precompute_compress(level=LEVEL)
                self.ready.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data:
            return 0.0, 1.0
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        good, bad = (sum(len(compressor.compress(piece)) for piece in pieces) for compressor in self.ready)
        return (bad - good) / max(good, bad), min(good, bad) / len(data)


def _terms(difference, ratio) -> np.ndarray:
    d, r = np.clip(np.asarray(difference, float), -1, 1) * 4, np.clip(np.asarray(ratio, float), 0, 1.5) * 4
    return np.stack([np.ones_like(d), d, r, d * d, r * r, d * r], axis=-1)


def calibrate(difference, ratio, labels) -> np.ndarray:
    """Weights of a logistic fit of the labels on both measures, with a small penalty.

    Newton steps are halved until they improve the fit, so it always gets to its single optimum.
    """
    x, y = _terms(difference, ratio), np.asarray(labels, float)
    weights = np.zeros(x.shape[1])

    def loss(at: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, x @ at) - y * (x @ at)) + 0.05 * at @ at

    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(weights)), slope)
        while np.abs(step).max() >= 1e-9 and loss(weights - step) > loss(weights):
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights
    raise RuntimeError(f"the fit did not settle within {STEPS} steps")


def probability(weights: np.ndarray, difference: float, ratio: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(_terms(difference, ratio) @ weights, -30, 30))))


def quality_scores(documents: DataFrame, labels: DataFrame, excerpts: int = EXCERPTS, calibrated: int = CALIBRATED) -> DataFrame:
    """One row for each row of `documents` (doc_id, text): doc_id, score from 0 to 1 (good).

    `labels` (doc_id, label 1 for good, 0 for bad) tells what to learn from: at most `excerpts`
    texts of either kind give an excerpt to its dictionary, and at most `calibrated` texts fit the
    probabilities. Only the text decides a score. An empty or null text is scored as one that no
    dictionary helps with; without labels every score is 0.5. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    known = labels.filter("label is not null and doc_id is not null").withColumn("place", F.xxhash64("doc_id"))
    at = f"1 + pmod(place, greatest(length(text) - {EXCERPT_CHARS}, 0) + 1)"
    excerpt = F.expr(f"substring(text, cast({at} as int), {EXCERPT_CHARS})")
    ends = []
    for label in (1, 0):
        chosen = known.filter(F.col("label") == label).orderBy("place").limit(excerpts)
        found = texts.filter("text is not null").join(F.broadcast(chosen), "doc_id").select("place", excerpt.alias("text"))
        ends.append(dictionary([row.text for row in found.orderBy("place", "text").collect()]))
    measure = Compressors(*ends)
    fitted = texts.join(F.broadcast(known.orderBy(F.desc("place")).limit(calibrated)), "doc_id").select("text", F.col("label").cast("int"))
    rows = map_rows(fitted, lambda text, label: (*measure(text), label), "difference double, ratio double, label int").toPandas()
    weights = calibrate(rows["difference"], rows["ratio"], rows["label"])
    return map_rows(
        texts.withColumn("doc_id", F.col("doc_id").cast("long")),
        lambda doc, text: (doc, probability(weights, *measure(text))), "doc_id long, score double",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of its labels."""
    labels = learnable(read_table(spark, root, "labels"), "quality", 5, 0)
    return judged(quality_scores(read_table(spark, root, "documents"), labels), 5, 0)
