"""Keep the daily artworks table current as responses land.

Each micro-batch (1) lands its day-scoped daily and metadata responses in a
raw table partitioned by featured day and batch id, then (2) rebuilds only
the featured days the batch touched from everything landed for those days,
and (3) overwrites exactly those day partitions of the curated table.  A
listing and its metadata may arrive in different batches and days may
arrive in any order: a day is always rebuilt from all of its landed rows.
Both writes replace only partitions the batch owns, so a batch retried
after a failure leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.artworks import DAILY_COLUMNS, build_daily_artworks
from .jobs import run_available, stream_table, work_dirs

DAY_SCOPE = r"^\d{4}-\d{2}-\d{2}$"


def _day_rows(log: DataFrame) -> DataFrame:
    """Responses that can change a featured day: its listings and metadata."""
    return log.filter(F.col("endpoint").isin("daily", "metadata") & F.col("scope").rlike(DAY_SCOPE)).withColumn(
        "featured_day", F.col("scope").try_cast("date")
    ).filter(F.col("featured_day").isNotNull())


def start_daily_curation(log_stream: DataFrame, landed: str, curated: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    def rebuild(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _day_rows(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("featured_day", "batch_id").parquet(landed)
        touched = rows.select("featured_day").distinct()
        if touched.isEmpty():
            return
        history = spark.read.parquet(landed).join(F.broadcast(touched), "featured_day", "left_semi")
        days = build_daily_artworks(history.drop("featured_day", "batch_id"))
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("featured_day").parquet(curated)

    w = log_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(rebuild)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_curated(spark: SparkSession, curated: str) -> DataFrame:
    return spark.read.parquet(curated).select(*DAILY_COLUMNS)


def incremental_daily_curation(spark: SparkSession, root: str) -> DataFrame:
    """The daily artworks table maintained incrementally from the response stream."""
    out, chk = work_dirs(spark, "daily_curation")
    q = start_daily_curation(stream_table(spark, f"{root}/api_responses.parquet"), f"{out}/landed", f"{out}/curated", chk)
    run_available(q)
    return read_curated(spark, f"{out}/curated")
