"""Reading lake tables by name under a root path.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``.  Callers
select columns and filter right after reading so that column pruning and
predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def responses(spark: SparkSession, root: str) -> DataFrame:
    """The response log: one row per landed API response (copies possible)."""
    return read_table(spark, root, "api_responses")
