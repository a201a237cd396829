"""Order-dependent selection and numbering, expressed without single-task windows.

``latest_by`` keeps the last record per key with ``max_by`` over an explicit
ordering struct, so it aggregates map-side before the shuffle and never
depends on row order.  ``number_within`` numbers rows inside groups of any
size: a range-partitioned sort splits even a huge group across tasks, and a
small per-(group, partition) count table turns partition-local positions into
exact group positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    Exact copies tie on the whole ordering struct and carry equal values, so
    landing a record twice cannot change the result.
    """
    o = F.struct(*_cols(order))
    v = F.struct(*_cols(values))
    out = df.groupBy(*keys).agg(F.max_by(v, o).alias("_latest"), *extra_aggs)
    return out.select(*keys, "_latest.*", *[a for a in out.columns if a not in (*keys, "_latest")])


def number_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    name: str = "rn",
) -> DataFrame:
    """Add a 1-based ``name`` numbering rows of each group in ``order``.

    Works for groups larger than one task can hold: rows are range-partitioned
    by (groups, order), numbered by ``monotonically_increasing_id`` inside each
    partition, and shifted by the counts of the same group in earlier
    partitions.  Only the (group, partition) count table is aggregated, and it
    is bounded by groups + partitions.  Range boundaries are sampled anew
    whenever a plan runs, so the rows are stored with their partition and
    place before both are used.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.spark_partition_id()
    ).checkpoint()
    counts = tagged.groupBy(*groups, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    same = [tagged["_pid"] == counts["_pid"], *(tagged[g].eqNullSafe(counts[g]) for g in groups)]
    joined = tagged.join(counts, same).select(tagged["*"], "_first", "_before")
    return joined.withColumn(name, (F.col("_mid") - F.col("_first") + 1 + F.col("_before")).cast("bigint")).drop(
        "_mid", "_pid", "_first", "_before"
    )


def top_n(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "rank",
    salt_on: Sequence[str] = (),
    salts: int = 64,
) -> DataFrame:
    """Ranks 1..n per group by ``order``, ties broken by later ``order`` terms.

    With ``salt_on`` the group is split into ``salts`` buckets by a hash of
    those columns; each bucket keeps its own top n, and only those
    ``salts * n`` rows per group meet in the final ranking, so one hot group
    is ranked by many tasks.  The result is exact: a row outside its bucket's
    top n cannot be in the group's top n.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    if salt_on:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]), F.lit(salts))
        df = (
            df.withColumn("_salt", salt)
            .withColumn("_lr", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order)))
            .filter(F.col("_lr") <= n)
            .drop("_salt", "_lr")
        )
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
