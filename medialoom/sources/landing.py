"""Landed files loaded into the raw tables that every job reads.

Files lie below one folder per raw table, in subfolders named for what the
files themselves don't say (``<column>=<value>``):

- ``api_responses/**``: JSON lines, one response per line, in any folders;
- ``tracked_ids/list_date=D/source_list=L``: CSV with the header ``ids``;
- ``crawl_seeds/seed_list=L``: CSV with one headed column;
- ``tsv_lines/dataset=N/drop_date=D``: the text lines of a drop;
- ``traffic_lines/source_file=P``, ``pagecount_lines/source_file=P``: the
  text lines of an hourly file, named by its stored path.

Suffixes tell compressed files. Text is kept character for character.  A
folder may hold any number of files; they follow each other by name.  A raw
table is written once: storing into a root that has it already fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from ..session import ensure_utc
from .files import RESPONSE_LOG, exact_csv, number_lines

_BAD_LINE = "_bad_line"


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------------------
# API responses

def landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with the columns of the response log.

    ``_bad_line`` holds a line that isn't a response (cut short by a failed
    upload, say); it is null for all others.  Instants without an offset are
    UTC.
    """
    ensure_utc(spark)
    read = spark.read.option("recursiveFileLookup", "true").option("columnNameOfCorruptRecord", _BAD_LINE)
    return read.schema(f"{RESPONSE_LOG}, {_BAD_LINE} string").json(folder)


def store_responses(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load landed responses into ``root/api_responses.parquet``.

    Rows are sorted by endpoint and time over all files, so that a job which
    filters by either skips the other row groups with their bodies.  Lines
    that aren't responses go to ``root/api_response_rejects.parquet`` with
    the file they came from.  Returns the stored table.
    """
    rows = landed_responses(spark, folder)
    order = ["endpoint", "fetched_at", "response_id"]
    good = rows.filter(F.col(_BAD_LINE).isNull()).drop(_BAD_LINE)
    good.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(_table(root, "api_responses"))
    # The reader needs another column beside the bad line to parse at all.
    bad = rows.select("*", F.col("_metadata.file_path").alias("source_file")).filter(F.col(_BAD_LINE).isNotNull())
    bad.select("source_file", F.col(_BAD_LINE).alias("line"), F.coalesce("response_id", F.lit(None)).alias("response_id")).write.parquet(
        _table(root, "api_response_rejects")
    )
    return read_table(spark, root, "api_responses")


# ---------------------------------------------------------------------------
# Id lists, seed lists, TSV drops and traffic files

def landed_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """(list_date, source_list, ids); an empty id is null."""
    lists = exact_csv(spark).schema("ids string, list_date date, source_list string").csv(folder)
    return lists.select("list_date", "source_list", F.nullif("ids", F.lit("")).alias("ids"))


def landed_seed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """(seed_list, seed_value), values as written."""
    return exact_csv(spark).schema("seed_value string, seed_list string").csv(folder).select("seed_list", "seed_value")


def landed_tsv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset, drop_date, line_no, line), lines counted from 0 within a drop."""
    lines = spark.read.schema("line string, dataset string, drop_date date").text(folder)
    return number_lines(lines, ["dataset", "drop_date"]).select("dataset", "drop_date", "line_no", "line")


def landed_traffic_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line) of hourly files."""
    return spark.read.schema("line string, source_file string").text(folder).select("source_file", "line")


LINE_TABLES = {
    "tracked_ids": landed_id_lists,
    "crawl_seeds": landed_seed_lists,
    "tsv_lines": landed_tsv_lines,
    "traffic_lines": landed_traffic_lines,
    "pagecount_lines": landed_traffic_lines,
}


def store_line_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load every landed list, drop and traffic file into its raw table under
    ``root``, and return all stored records (see ``line_records``)."""
    for name, load in LINE_TABLES.items():
        load(spark, f"{folder.rstrip('/')}/{name}").write.parquet(_table(root, name))
    return line_records(spark, root)


def line_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of the raw tables loaded from lists and text files in one
    form: (raw_table, source, day, line_no, value), repeats kept."""

    def records(name: str, source: str, value: str, day: str | None = None, line_no: str | None = None) -> DataFrame:
        def column(of: str | None, kind: str) -> Column:
            return (F.lit(None) if of is None else F.col(of)).cast(kind)

        return read_table(spark, root, name).select(
            F.lit(name).alias("raw_table"), F.col(source).alias("source"), column(day, "date").alias("day"),
            column(line_no, "bigint").alias("line_no"), F.col(value).alias("value"),
        )

    return reduce(DataFrame.unionByName, [
        records("tracked_ids", "source_list", "ids", day="list_date"),
        records("crawl_seeds", "seed_list", "seed_value"),
        records("tsv_lines", "dataset", "line", day="drop_date", line_no="line_no"),
        records("traffic_lines", "source_file", "line"),
        records("pagecount_lines", "source_file", "line"),
    ])
