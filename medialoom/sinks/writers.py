"""Writers for the lake's output layouts.

All writers take a DataFrame and a root URI (local, HDFS or object store:
only the URI differs) and rely on Spark's output committer, so a failed job
leaves no partial partition behind.  Partition columns come last in a
layout, and partition values are written as zero-padded text so that they
read back as text.

Rows are clustered by the partition columns with Spark's ``rebalance`` hint
rather than a plain hash repartition: adaptive execution then splits a
partition value that holds a large share of the rows (one hot day or
category) over several tasks and files, and merges small ones, so neither
one task nor one file has to take a hot value whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F


def date_parts(df: DataFrame, day: str, prefix: str = "") -> DataFrame:
    """Add zero-padded ``year``, ``month`` and ``day`` text columns for ``day``."""
    d = F.col(day)
    return df.withColumns({
        f"{prefix}year": F.date_format(d, "yyyy"),
        f"{prefix}month": F.date_format(d, "MM"),
        f"{prefix}day": F.date_format(d, "dd"),
    })


def _clustered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows grouped by ``by`` for a partitioned write, hot values split."""
    return df.hint("rebalance", *by)


def _replacing(df: DataFrame) -> DataFrameWriter:
    """An overwrite that replaces only the partitions present in ``df``."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_partitioned(df: DataFrame, root: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """Parquet under ``by`` folders; an overwrite replaces only the partitions
    present in ``df`` (a rerun for some days leaves the other days alone).
    Rows are clustered by the partition columns first, so each task writes
    few files."""
    _replacing(_clustered(df, by)).mode(mode).partitionBy(*by).parquet(root)


def write_raw_json(df: DataFrame, root: str, by: Sequence[str], body: str = "body",
                   compression: str = "gzip") -> None:
    """One line per response: the body exactly as landed, non-ASCII text
    unescaped; the file suffix follows the codec."""
    _replacing(_clustered(df.select(*by, body), by)).partitionBy(*by).option(
        "compression", compression
    ).text(root)


def write_id_list(df: DataFrame, root: str, by: Sequence[str] = ("list_date", "source_list"),
                  compression: str = "gzip") -> None:
    """CSV id lists with the single header ``ids``, one folder per list."""
    _replacing(_clustered(df.select(*by, "ids"), by)).partitionBy(*by).option(
        "header", "true"
    ).option("compression", compression).csv(root)


def write_chunked(df: DataFrame, root: str, max_rows: int, by: Sequence[str] = ()) -> None:
    """Parquet files of at most ``max_rows`` rows each."""
    w = _replacing(df).option("maxRecordsPerFile", str(max_rows))
    (w.partitionBy(*by) if by else w).parquet(root)


def existing_partitions(spark, root: str, by: Sequence[str]) -> DataFrame | None:
    """Distinct partition values already stored under ``root`` (None if empty)."""
    try:
        return spark.read.parquet(root).select(*by).distinct()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def write_idempotent(df: DataFrame, root: str, by: Sequence[str], on_exists: str = "replace") -> None:
    """Write partitions ``by``: ``replace`` overwrites the partitions of
    ``df``; ``skip`` leaves partitions that already exist and appends only
    new ones.  Either way a rerun gives the same stored table."""
    if on_exists not in ("replace", "skip"):
        raise ValueError("on_exists must be 'replace' or 'skip'")
    if on_exists == "replace":
        write_partitioned(df, root, by)
        return
    have = existing_partitions(df.sparkSession, root, by)
    new = df if have is None else df.join(F.broadcast(have), list(by), "left_anti")
    _clustered(new, by).write.mode("append").partitionBy(*by).parquet(root)


def write_features_and_stats(features: DataFrame, stats: DataFrame, features_root: str, stats_root: str,
                             by: Sequence[str] = ("source_file",)) -> None:
    """Gzip CSV link files per ``by`` value, then the statistics table.

    The statistics are written only after the features have committed, so a
    published statistics file always describes complete link files.
    """
    _replacing(_clustered(features, by)).partitionBy(*by).option("header", "true").option(
        "compression", "gzip"
    ).option("escape", '"').csv(features_root)
    stats.write.mode("overwrite").parquet(stats_root)
