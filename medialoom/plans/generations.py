"""Older- and current-generation artwork files read as one table.

The older jobs wrote the same artworks under other column names and kept the
featured time with its zone, as an instant.  The current jobs drop the zone
and keep the source wall clock.  Reading both folders as one table therefore
renames the older columns, turns zoned instants into UTC wall clocks, and
drops the pandas row index some older files carry.  Every step is a column
expression, so the merge is two Parquet scans and a union, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from ..functions.time import utc_wall
from ..session import ensure_utc

# Older column name -> current column name.
OLD_TO_NEW = {
    "day_of_daily_deviation": "daily_time",
    "poular_24hr_time": "popular_time",
    "data": "stats_time",
}

# Older columns that hold a zoned featured or sampling time.
ZONED = ("day_of_daily_deviation",)

# Row index column that pandas stores when a frame is written with its index.
PANDAS_INDEX = "__index_level_0__"

PARTITION_COLUMNS = ("year", "month", "day")


def _to_utc_wall(df: DataFrame, name: str):
    """A zoned time as its UTC wall clock: instants are rendered in UTC,
    text with an offset is parsed with that offset first."""
    t = df.schema[name].dataType
    if isinstance(t, TimestampType):
        return utc_wall(F.col(name))
    if isinstance(t, StringType):
        return utc_wall(F.to_timestamp(F.col(name)))
    return F.col(name).cast("timestamp_ntz")


def upgrade_old_generation(old: DataFrame) -> DataFrame:
    """Older rows in the current layout: index dropped, zoned times in UTC,
    columns renamed."""
    if PANDAS_INDEX in old.columns:
        old = old.drop(PANDAS_INDEX)
    zoned = {c: _to_utc_wall(old, c) for c in ZONED if c in old.columns}
    if zoned:
        old = old.withColumns(zoned)
    renames = {k: v for k, v in OLD_TO_NEW.items() if k in old.columns}
    return old.withColumnsRenamed(renames)


def build_merged_generations(old: DataFrame, new: DataFrame) -> DataFrame:
    """One table of both generations, matched by column name.

    ``generation`` tells the rows apart.  A column present in only one
    generation is null in the other.  When both tables carry the lake's
    ``year``/``month``/``day`` partition columns, ``featured_day`` is rebuilt
    from them.
    """
    up = upgrade_old_generation(old).withColumn("generation", F.lit("old"))
    cur = new.withColumn("generation", F.lit("new"))
    merged = cur.unionByName(up, allowMissingColumns=True)
    if all(c in merged.columns for c in PARTITION_COLUMNS):
        day = F.make_date(*[F.col(c).cast("int") for c in PARTITION_COLUMNS])
        merged = merged.withColumn("featured_day", day).drop(*PARTITION_COLUMNS)
    return merged


def read_generation(spark: SparkSession, path: str) -> DataFrame:
    """One generation's Parquet files; schemas of its files are merged, since
    only some older files carry the row index column."""
    ensure_utc(spark)
    return spark.read.option("mergeSchema", "true").parquet(path)


def merged_artwork_generations(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Older and current daily artwork files under two folders, as one table."""
    return build_merged_generations(read_generation(spark, old_path), read_generation(spark, new_path))
