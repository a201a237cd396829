"""Structured Streaming forms of the batch jobs.

Each job reads landed rows as a file stream, keeps its progress in a
checkpoint folder and writes to an output folder, so a restart resumes
where it stopped and repeats nothing.  ``run_available`` processes all files
present now (``availableNow``) and stops; the same query runs continuously
with any other trigger.  Output that a micro-batch writes is keyed by its
batch id, so a batch retried after a failure replaces its own output.

State is kept only where a job needs it: copies of a response are removed
with streaming de-duplication; every other job is stateless per batch and
its final table is an aggregate over the batch outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.responses import response_status
from ..operators.wikitext import explode_links
from ..session import ensure_checkpoint_dir, ensure_utc
from ..sources.text_tables import parse_traffic_lines

DUE_DAYS = 3


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files.

    A folder is watched for new files.  A table stored as one file is read
    through its folder with a file-name filter, since a file stream watches
    folders.
    """
    ensure_utc(spark)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def work_dirs(spark: SparkSession, name: str, base: str | None = None) -> tuple[str, str]:
    """(output, checkpoint) folders of a new run of job ``name``.

    Without ``base`` they are placed under the session's reliable checkpoint
    folder, which a cluster shares between executors.
    """
    root = (base or ensure_checkpoint_dir(spark)).rstrip("/") + f"/streams/{name}-{uuid.uuid4().hex}"
    return f"{root}/out", f"{root}/checkpoint"


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has consumed its input."""
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------------------
# Sampling due dates as id lists land (stateless)

def due_rows(ids: DataFrame, days: int = DUE_DAYS) -> DataFrame:
    """An id listed on day d is due for sampling on d+1 .. d+days."""
    return ids.filter(F.col("ids").isNotNull()).select(
        F.explode(F.sequence(F.date_add("list_date", 1), F.date_add("list_date", days))).alias("due_date"),
        "source_list", "ids",
    )


def start_tracked_ids_stream(ids_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    w = due_rows(ids_stream).writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_due_dates(spark: SparkSession, out: str) -> DataFrame:
    """Due dates written so far; repeated lists collapse."""
    return spark.read.parquet(out).select("due_date", "source_list", "ids").distinct()


def tracked_ids_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sampling due dates derived from id lists as they land."""
    out, chk = work_dirs(spark, "tracked_ids")
    run_available(start_tracked_ids_stream(stream_table(spark, f"{root}/tracked_ids.parquet"), out, chk))
    return read_due_dates(spark, out)


# ---------------------------------------------------------------------------
# Hourly response health (stateful: copies removed across batches)

def start_response_health_stream(log_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts per (hour, endpoint, status); each response_id counts once.

    Copies of a response share every column, so de-duplication on
    response_id keeps the first copy wherever it lands.  There is no
    watermark: an hour stays open for late rows.  Each batch appends the
    updated counts tagged with its batch id; the newest count per key wins.

    Exact counting with late rows means the de-duplication state holds every
    response id seen, spread over the shuffle partitions; at scale run it on
    the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
    so that state lives on local disk rather than in executor memory.
    """
    counts = (
        log_stream.select(
            "response_id", F.date_trunc("hour", "fetched_at").alias("hour"), "endpoint",
            response_status().alias("status"),
        )
        .dropDuplicates(["response_id"])
        .groupBy("hour", "endpoint", "status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("responses"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_response_health(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.option("basePath", out).parquet(f"{out}/batch_id=*")
    return updates.groupBy("hour", "endpoint", "status").agg(
        F.max_by("responses", "batch_id").cast("bigint").alias("responses")
    )


def response_health_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly responses per endpoint and status, kept current as rows land."""
    out, chk = work_dirs(spark, "response_health")
    run_available(start_response_health_stream(stream_table(spark, f"{root}/api_responses.parquet"), out, chk))
    return read_response_health(spark, out)


# ---------------------------------------------------------------------------
# Page-view totals (stateless partial sums per batch)

def start_pageview_totals_stream(lines_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each batch writes its own partial (day, project) sums; totals are the
    sum of the partials, so no state is kept between batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ok = parse_traffic_lines(batch).filter(F.col("reason").isNull())
        part = ok.groupBy(F.to_date("hour").alias("day"), "project").agg(
            F.sum("views").alias("views"), F.count(F.lit(1)).alias("lines")
        )
        part.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_pageview_totals(spark: SparkSession, out: str) -> DataFrame:
    parts = spark.read.option("basePath", out).parquet(f"{out}/batch_id=*")
    return parts.groupBy("day", "project").agg(
        F.sum("views").cast("bigint").alias("views"), F.sum("lines").cast("bigint").alias("lines")
    )


def pageview_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running views and accepted lines per project and day."""
    out, chk = work_dirs(spark, "pageview_totals")
    run_available(start_pageview_totals_stream(stream_table(spark, f"{root}/traffic_lines.parquet"), out, chk))
    return read_pageview_totals(spark, out)


# ---------------------------------------------------------------------------
# Links of streamed revisions (stateless)

STREAM_LINK_COLUMNS = ["revision_id", "pos", "wiki", "page_id", "link", "tosection", "anchor",
                       "section_name", "section_level", "section_number"]


def start_revision_link_stream(revisions_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    links = explode_links(revisions_stream, ["revision_id", "wiki", "page_id"]).select(*STREAM_LINK_COLUMNS)
    w = links.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def revision_link_stream(spark: SparkSession, root: str) -> DataFrame:
    """Links extracted from revisions as they stream in."""
    out, chk = work_dirs(spark, "revision_links")
    run_available(start_revision_link_stream(stream_table(spark, f"{root}/wiki_revisions.parquet"), out, chk))
    return spark.read.parquet(out).select(*STREAM_LINK_COLUMNS)
