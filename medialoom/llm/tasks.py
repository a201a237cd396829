"""Running a Python function over the rows of a table inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from ..session import ensure_checkpoint_dir, ensure_small_batches


#: Rows handled at a time, so that a task never holds the results of a whole Arrow batch.
ROWS_AT_ONCE = 256


def map_rows(rows: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """One output row for each row: `function` takes its values and returns a tuple.

    `schema` gives the output columns. Rows come in Arrow batches; results leave the task after
    every ROWS_AT_ONCE rows.
    """
    return flat_map_rows(rows, lambda *values: (function(*values),), schema)


def flat_map_rows(rows: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """As `map_rows`, with any number of output rows for each row."""
    ensure_small_batches(rows.sparkSession)
    out = _parse_datatype_string(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out)
        for part in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
            made = [row for values in zip(*(column.to_pylist() for column in part.columns)) for row in function(*values)]
            columns = list(zip(*made)) if made else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(run, out)


def keeps_columns(step: Callable) -> Callable:
    """Lets `step(documents, ...)`, which returns documents, add columns of any name on its way.

    Columns that it has no use for are numbered meanwhile, so their names cannot clash.
    """

    @wraps(step)
    def run(documents: DataFrame, *others, **options) -> DataFrame:
        given = {c: f"given {k}" for k, c in enumerate(documents.columns) if c not in ("doc_id", "text", "n_chars")}
        made = step(documents.withColumnsRenamed(given), *others, **options)
        return made.withColumnsRenamed({number: name for name, number in given.items()})

    return run


#: Spark's setting to delete a query's shuffle files when the query ends.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there.

    Later steps neither compute them again nor lose them with an executor, so the shuffle files
    behind them are deleted at once instead of filling the disks until the job ends.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(RELEASE, None)
    spark.conf.set(RELEASE, "true")
    try:
        return rows.select("*").checkpoint(eager=True)  # a query takes the setting when it is made
    finally:
        spark.conf.unset(RELEASE) if before is None else spark.conf.set(RELEASE, before)


def written(rows: DataFrame) -> DataFrame:
    """As `stored`, in compressed columns: less disk for large rows, more time for small tables."""
    spark = rows.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/written-{uuid.uuid4().hex}"
    before = spark.conf.get(RELEASE, None)
    spark.conf.set(RELEASE, "true")
    try:
        rows.select("*").write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(RELEASE) if before is None else spark.conf.set(RELEASE, before)
    return spark.read.schema(rows.schema).parquet(path)


#: Rows of the table that `probable` broadcasts, each with 64 bits.
MARK_ROWS = 1 << 18


def _marked(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows with `_known`: whether their value of `column` may be among that of `keys`."""
    row = f"pmod(xxhash64({column}), {MARK_ROWS})"
    bit = f"shiftleft(1L, cast(pmod(shiftright(xxhash64({column}), 32), 64) as int))"
    marks = keys.groupBy(F.expr(row).alias("_row")).agg(F.bit_or(F.expr(bit)).alias("_bits"))
    known = F.expr(f"coalesce(_bits & {bit} != 0, false)")
    return rows.withColumn("_row", F.expr(row)).join(F.broadcast(marks), "_row", "left").withColumn("_known", known).drop("_row", "_bits")


def probable(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose value of `column` is among that of `keys`, and by chance a few others.

    The keys are broadcast as a table of marks of fixed size, however many they are; an exact join
    may follow on what is left.
    """
    return _marked(rows, keys, column).filter("_known").drop("_known")


def improbable(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows that `probable` leaves out."""
    return _marked(rows, keys, column).filter("not _known").drop("_known")


def without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose value of `column` is not among that of `keys`; only rows that may be are shuffled."""
    marked = _marked(rows, keys, column)
    clear = marked.filter("not _known").drop("_known")
    return clear.unionByName(marked.filter("_known").drop("_known").join(keys.select(column), column, "left_anti").select(rows.columns))
