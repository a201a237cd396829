"""Parsers that turn landed text lines into typed tables.

Every parser takes a DataFrame of lines (as ``read_lines`` in
``sources.files`` produces from real files) and returns typed rows.  All
splitting and checking is done with JVM string functions, so a scan of many
files is parallel per file split and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that marks a null field in the TSV drops.
TSV_NULL = "\\N"

# A non-negative decimal integer, the only accepted form of a traffic count.
COUNT_PATTERN = r"\A[0-9]+\z"

# An integer or decimal number, optionally signed, as TSV numbers are written.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Hourly file name: pageviews-YYYYMMDD-HHMMSS(.gz)
HOURLY_FILE = r"-(\d{8})-(\d{6})(?:\.[a-z0-9]+)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Part index: "file language", white-space separated, no header

def parse_part_index(lines: DataFrame, line: str = "line") -> DataFrame:
    """(month, line_no, file, lang); lines of more than two fields are skipped,
    a one-field line gives a null language.  Quotes are ordinary characters."""
    fields = F.split(F.regexp_replace(F.col(line), r"^[ \t]+|[ \t]+$", ""), r"[ \t]+")
    parsed = lines.select("month", "line_no", fields.alias("_f"))
    return parsed.filter(F.size("_f") <= 2).select(
        "month",
        F.col("line_no").cast("bigint").alias("line_no"),
        F.get("_f", 0).alias("file"),
        F.get("_f", 1).alias("lang"),
    )


# ---------------------------------------------------------------------------
# Hourly traffic lines: "project title views bytes", single spaces

def hour_of_file(path: Column | str) -> Column:
    """Hour stamp encoded in an hourly file name, as a wall-clock timestamp."""
    p = _c(path)
    stamp = F.concat(F.regexp_extract(p, HOURLY_FILE, 1), F.regexp_extract(p, HOURLY_FILE, 2))
    return F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")


def parse_traffic_lines(traffic: DataFrame, line: str = "line", source_file: str = "source_file") -> DataFrame:
    """Every line with its fields typed and a ``reason`` when it is rejected.

    Accepted lines have exactly four single-space separated fields and
    non-negative integer views and bytes; ``reason`` is then null.  Titles are
    kept as written (percent-encoding and quotes included).
    """
    f = F.split(F.col(line), " ", -1)
    hour = hour_of_file(source_file)
    parsed = traffic.select(
        F.col(source_file).alias("source_file"), F.col(line).alias("line"), f.alias("_f"), hour.alias("hour")
    )
    views, size = (F.when(F.get("_f", k).rlike(COUNT_PATTERN), F.get("_f", k).try_cast("bigint")) for k in (2, 3))
    reason = (
        F.when(F.size("_f") != 4, F.lit("field_count"))
        .when(views.isNull(), F.lit("bad_views"))
        .when(size.isNull(), F.lit("bad_bytes"))
    )
    return parsed.select(
        "source_file",
        F.date_format("hour", "yyyy-MM").alias("month"),
        "hour",
        "line",
        F.get("_f", 0).alias("project"),
        F.get("_f", 1).alias("title"),
        views.alias("views"),
        size.alias("bytes"),
        reason.alias("reason"),
    )


# ---------------------------------------------------------------------------
# Dated TSV drops: header line 0, tab separated, '\N' null, quotes literal

def tsv_headers(tsv: DataFrame) -> DataFrame:
    """(dataset, drop_date, names): the drop's own header, else the dataset's
    earliest header.  One row per drop, so it is as small as the file count."""
    own = tsv.filter(F.col("line_no") == 0).groupBy("dataset", "drop_date").agg(
        F.min("line").alias("header")
    )
    earliest = own.groupBy("dataset").agg(F.min_by("header", "drop_date").alias("fallback"))
    drops = tsv.select("dataset", "drop_date").distinct()
    h = drops.join(own, ["dataset", "drop_date"], "left").join(earliest, "dataset", "left")
    return h.select(
        "dataset", "drop_date", F.split(F.coalesce("header", "fallback"), "\t", -1).alias("names")
    )


def tsv_long_form(tsv: DataFrame) -> DataFrame:
    """One row per (dataset, drop_date, line_no, field) of every data line.

    Fields follow the header: a short line gives nulls for the missing
    fields and extra fields are dropped.  ``\\N`` is null, text is kept as
    written, ``num_value`` is the value when it is an integer or decimal.
    """
    # Each (dataset, drop_date, line_no) is landed once: no copy removal needed.
    data = tsv.filter(F.col("line_no") > 0)
    heads = F.broadcast(tsv_headers(tsv))
    rows = data.join(heads, ["dataset", "drop_date"], "inner").select(
        "dataset", "drop_date", F.col("line_no").cast("bigint").alias("line_no"),
        F.split("line", "\t", -1).alias("_v"), "names",
    )
    cells = rows.select(
        "dataset", "drop_date", "line_no", "_v", F.posexplode("names").alias("_i", "field")
    )
    raw = F.get(F.col("_v"), F.col("_i"))
    value = F.when(raw == F.lit(TSV_NULL), F.lit(None).cast("string")).otherwise(raw)
    out = cells.select("dataset", "drop_date", "line_no", "field", value.alias("value"))
    return out.withColumn(
        "num_value", F.when(F.col("value").rlike(NUMBER_PATTERN), F.col("value").try_cast("double"))
    )


def latest_tsv_records(tsv: DataFrame, dataset: str, key: str, fields: list[str]) -> DataFrame:
    """The records of a dataset's latest drop: ``key`` and ``fields`` as text.

    Of lines with the same key the last one counts. Nulls, short lines and
    headers are read as in ``tsv_long_form``, but each line stays one row.
    """
    lines = tsv.filter(F.col("dataset") == dataset)
    latest = lines.agg(F.max("drop_date").alias("drop_date"))
    values, names = F.split("line", "\t", -1), F.col("names")
    rows = lines.filter(F.col("line_no") > 0).join(F.broadcast(latest), "drop_date").join(
        F.broadcast(tsv_headers(lines)), ["dataset", "drop_date"]
    )
    columns = {f: F.nullif(F.try_element_at(values, F.nullif(F.array_position(names, f), F.lit(0)).cast("int")), F.lit(TSV_NULL)) for f in (key, *fields)}
    records = rows.select("line_no", *[value.alias(name) for name, value in columns.items()]).filter(F.col(key).isNotNull())
    return records.groupBy(key).agg(F.max_by(F.struct(*fields), "line_no").alias("r")).select(key, "r.*")
