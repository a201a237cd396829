"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

UTC = "UTC"
#: Spark's setting for the size of the batches in which Python tasks get their rows, and its value here.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All instants are interpreted and rendered in UTC.

    Wall-clock columns (``timestamp_ntz``) are derived from instants with casts,
    which use the session zone, so every job pins it to UTC first.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def ensure_small_batches(spark: SparkSession) -> SparkSession:
    """Python tasks get their rows in small batches, also if rows are large.

    With Spark's own limit, 10,000 rows, a batch of texts takes tens of MB in each task's worker.
    A size that the session already has is kept.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, shared by all executors.

    A cluster names it in ``spark.checkpoint.dir``; a folder that the session
    already has is kept, since Spark makes a new subfolder each time one is
    set.  Only a local session without one (tests, a laptop) gets a fresh
    folder of its own, since a machine-local folder cannot serve executors on
    other hosts.
    """
    present = spark.sparkContext.getCheckpointDir()
    if present:
        return present
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
        import tempfile

        folder = tempfile.mkdtemp(prefix="medialoom-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()
