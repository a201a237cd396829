"""Quality rules that vote, weighted by how far they can be trusted.

Each rule calls a text good or bad, or abstains. How often each rule is right is estimated from how
the rules agree over the whole corpus, by expectation-maximisation, without any labels; a text is
kept by its posterior probability of being good. All texts with the same votes count as one row, so
an iteration reads 3 ** rules rows at most, however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from .tasks import stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEATED_RUN = 8
ITERATIONS = 25
#: Smallest change of the share of good texts that calls for another iteration.
SETTLED = 1e-4

#: What each rule calls bad, then what it calls good; it abstains on the rest.
RULES = {
    "symbols": ("20 * n_symbols > word_chars", "false"),
    "repeated_words": ("5 * n_repeat_words > n_words", "false"),
    "repeated_lines": ("3 * n_dup_lines > n_lines", "false"),
    "capitals": ("4 * n_capitals > word_chars", "false"),
    "word_length": ("word_chars < 2 * n_words or word_chars > 15 * n_words", "false"),
    "distinct_words": ("5 * n_distinct < n_words", "false"),
    "prose": ("false", "200 * n_symbols <= word_chars and n_repeat_words = 0 and 10 * n_capitals <= word_chars"),
}


def measured(documents: DataFrame) -> DataFrame:
    """The counts that rules use, for each row of `documents` (doc_id, text); a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counts = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("runs"),
    ).withColumn("n_distinct", F.size(F.array_distinct("runs")).cast("long"))
    for words_each in (1, 2, 4):  # a run of 8 words is two of 4, each of which is two of 2
        counts = counts.withColumn("runs", _doubled("runs", words_each))
    repeats = counts.withColumn("placed", _placed("runs")).drop("runs").withColumn("places", _repeated_places("placed")).drop("placed")
    return repeats.withColumn("n_repeat_words", _covered("places")).drop("places")


def _doubled(runs: str, size: int) -> Column:
    """Hashes of all runs of twice `size` words, from those of `size` words."""
    behind = F.slice(runs, size + 1, F.greatest(F.size(runs) - size, F.lit(0)))
    ahead = F.slice(runs, 1, F.greatest(F.size(runs) - size, F.lit(0)))
    return F.zip_with(ahead, behind, lambda one, other: F.xxhash64(one, other))


def _placed(runs: str) -> Column:
    """The runs with their places, in order of their hashes; null if none occurs twice."""
    placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), placed)


def _repeated_places(placed: str) -> Column:
    """Sorted places of the runs that occur more than once: the one before or behind is the same."""
    same = F.filter(placed, lambda one, k: F.coalesce(
        (F.get(placed, k - 1)["run"] == one["run"]) | (F.get(placed, k + 1)["run"] == one["run"]), F.lit(False)
    ))
    return F.sort_array(F.transform(same, lambda one: one["at"]))


def _covered(places: str) -> Column:
    """Words that lie in a run starting at any of the places."""
    each = F.transform(places, lambda at, k: F.least(F.lit(REPEATED_RUN), F.coalesce(F.get(places, k + 1) - at, F.lit(REPEATED_RUN))))
    return F.coalesce(F.aggregate(each, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")


def _posterior(share: float, rates: dict[str, tuple[float, ...]]) -> Column:
    """Probability that a text with given votes is good: 1 is a vote for good, -1 for bad, 0 for neither."""
    odds = F.log(F.lit(share / (1 - share)))
    for rule, (up_good, down_good, up_bad, down_bad) in rates.items():
        odds = odds + F.when(F.col(rule) > 0, F.log(F.lit(up_good / up_bad))).when(F.col(rule) < 0, F.log(F.lit(down_good / down_bad))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame, rules: list[str]) -> tuple[float, dict[str, tuple[float, ...]]]:
    """Share of good texts, and how often each rule votes for good and for bad on good and bad texts.

    `votes` has the rules' votes and n, the texts with these votes.
    """
    share, rates = 0.8, {rule: (0.6, 0.05, 0.2, 0.4) for rule in rules}
    for _ in range(ITERATIONS):
        good = F.col("n") * F.col("_good")
        bad = F.col("n") - good
        sums = [F.sum(F.when(F.sign(rule) == vote, weight).otherwise(0.0)).alias(f"{rule}_{k}") for rule in rules for k, (weight, vote) in enumerate(((good, 1), (good, -1), (bad, 1), (bad, -1)))]
        found = votes.withColumn("_good", _posterior(share, rates)).agg(F.sum(good).alias("good"), F.sum(bad).alias("bad"), *sums).first()
        if found.good is None:
            break
        # One text is added to either side of each count, so no rate reaches 0 or 1.
        before, share = share, (found.good + 1) / (found.good + found.bad + 2)
        rates = {rule: tuple((found[f"{rule}_{k}"] + 1) / ((found.good, found.bad)[k // 2] + 3) for k in range(4)) for rule in rules}
        if abs(share - before) < SETTLED:
            break
    return share, rates


def quality_verdicts(documents: DataFrame, rules: dict[str, tuple[str, str]] = RULES, least: float = 0.5) -> DataFrame:
    """One row for each row of `documents` (doc_id, text): its counts, base_failed, quality and kept.

    quality is the posterior probability that the text is good. Texts of fewer than 20 words and
    those with over 30 % of their words in repeated runs fail outright. `rules` are conditions on the
    counts of `measured`. An empty or null text has counts of 0 and fails. Other columns are ignored.
    """
    counts = stored(measured(documents))
    cast = {rule: F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for rule, (bad, good) in rules.items()}
    votes = stored(counts.select(*(vote.alias(rule) for rule, vote in cast.items())).groupBy(*cast).agg(F.count(F.lit(1)).alias("n")))
    share, rates = estimate(votes, list(cast))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counts.withColumns(cast).select(*counts.columns, failed.alias("base_failed"), _posterior(share, rates).alias("quality"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the rules keep, with the counts behind it."""
    return quality_verdicts(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
