"""Batched lookups through a caller-supplied fetch function.

Remote APIs answer several ids per call (up to 50 for metadata, 10 when
counters are asked for, 1 for documents).  ``lookup_batched`` numbers the
distinct keys of each scope in key order, cuts them into batches, and calls
``fetch`` once per batch inside the tasks, through ``mapInPandas``.  Every
call gives one response-log row, failed calls included, so the output feeds
the same parsing jobs as landed responses.

The grouping is bounded by the batch size, so no task ever holds more than
one batch of keys per call.  Calls have side effects (request quotas), and
Spark may re-run a task after a failure: persist or write the result before
using it more than once, and let ``fetch`` own throttling and login.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from .ordering import number_within

# Batch sizes the remote APIs accept: documents, metadata with counters,
# metadata without counters.
BATCH_SIZES = (1, 10, 50)

CALL_FIELDS = [
    StructField("call_id", LongType(), False),
    StructField("endpoint", StringType(), False),
    StructField("batch", LongType(), False),
    StructField("label", StringType(), False),
    StructField("keys", ArrayType(StringType()), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("transport_error", StringType(), True),
    StructField("body", StringType(), True),
]


def key_batches(keys: DataFrame, key: str, batch_size: int, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null keys of each scope in batches of ``batch_size``.

    Keys are numbered in ascending order per scope (a range-partitioned
    numbering, so a huge scope is spread over many tasks); ``label`` gives
    the 1-based ``from-to`` positions of the batch.  Only groups of at most
    ``batch_size`` keys are collected.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    k = keys.select(*scope, F.col(key).cast("string").alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    numbered = number_within(k, list(scope), ["_key"], "_n")
    b = numbered.withColumn("batch", F.floor((F.col("_n") - 1) / batch_size).cast("bigint"))
    g = b.groupBy(*scope, "batch").agg(
        F.min("_n").alias("_lo"), F.max("_n").alias("_hi"),
        F.array_sort(F.collect_list(F.struct("_n", "_key"))).alias("_items"),
    )
    return g.select(
        *scope, "batch",
        F.concat_ws("-", F.col("_lo").cast("string"), F.col("_hi").cast("string")).alias("label"),
        F.col("_items._key").alias("keys"),
    )


def _caller(fetch: Callable[[list[str]], str], endpoint: str, scope: Sequence[str]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            out = []
            for row in pdf.itertuples(index=False):
                r = row._asdict()
                keys = [str(k) for k in r["keys"]]
                error = body = None
                try:
                    body = fetch(keys)
                except TimeoutError:
                    error = "timeout"
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                out.append({
                    **{c: r[c] for c in scope},
                    "call_id": r["call_id"], "endpoint": endpoint, "batch": r["batch"], "label": r["label"],
                    "keys": keys, "fetched_at": pd.Timestamp.now(tz="UTC"),
                    "transport_error": error, "body": None if body is None else str(body),
                })
            yield pd.DataFrame(out, columns=[*scope, *[f.name for f in CALL_FIELDS]])

    return run


def lookup_batched(
    keys: DataFrame,
    key: str,
    fetch: Callable[[list[str]], str],
    batch_size: int,
    endpoint: str = "lookup",
    scope: Sequence[str] = (),
    parallel_calls: int | None = None,
) -> DataFrame:
    """One response-log row per call of ``fetch`` on each batch of keys.

    ``fetch(keys) -> body`` returns the response text; an exception becomes
    a row with ``transport_error`` set and no body (``timeout`` for a
    ``TimeoutError``, as in landed responses).  ``parallel_calls`` caps
    how many calls run at once (one task per slot), which is how a caller
    keeps within a rate limit; by default the batches keep their partitions.
    """
    batches = key_batches(keys, key, batch_size, scope).withColumn(
        "call_id", F.xxhash64(F.lit(endpoint), *[F.col(c) for c in scope], F.col("batch"))
    )
    if parallel_calls:
        batches = batches.repartition(parallel_calls, "call_id")
    out_schema = StructType([*[batches.schema[c] for c in scope], *CALL_FIELDS])
    return batches.mapInPandas(_caller(fetch, endpoint, list(scope)), out_schema)
