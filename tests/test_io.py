import datetime as dt
import gzip
import os

from medialoom.sinks.writers import write_chunked, write_idempotent, write_partitioned, write_raw_json

from result_rows import rows


def test_partitioned_rerun_replaces_only_its_days(spark, scratch):
    out = f"{scratch}/t"
    a = spark.createDataFrame([("2020-01-01", "daily", 1), ("2020-01-02", "daily", 2)], "d string, l string, v int")
    write_partitioned(a, out, ["d", "l"])
    write_partitioned(a, out, ["d", "l"])
    b = spark.createDataFrame([("2020-01-02", "daily", 20), ("2020-01-02", "popular-24hr", 5)], "d string, l string, v int")
    write_partitioned(b, out, ["d", "l"])
    # Partition values are text; a declared schema keeps them text on read.
    got = rows(spark.read.schema("v int, d string, l string").parquet(out).select("d", "l", "v"))
    assert got == [("2020-01-01", "daily", 1), ("2020-01-02", "daily", 20), ("2020-01-02", "popular-24hr", 5)]


def test_idempotent_skip_keeps_existing(spark, scratch):
    out = f"{scratch}/t"
    a = spark.createDataFrame([("x", 1)], "d string, v int")
    write_idempotent(a, out, ["d"], on_exists="skip")
    write_idempotent(spark.createDataFrame([("x", 2), ("y", 3)], "d string, v int"), out, ["d"], on_exists="skip")
    assert rows(spark.read.parquet(out).select("d", "v")) == [("x", 1), ("y", 3)]


def test_raw_json_and_chunks(spark, scratch):
    # Made-up response bodies with non-ASCII text.
    df = spark.createDataFrame([("2020-01-01", '{"title": "Ünïcode ✓"}'), ("2020-01-01", '{"x": 1}')], "day string, body string")
    write_raw_json(df, f"{scratch}/raw", ["day"])
    files = [n for n in os.listdir(f"{scratch}/raw/day=2020-01-01") if n.endswith(".gz")]
    text = "".join(gzip.open(f"{scratch}/raw/day=2020-01-01/{n}", "rt", encoding="utf-8").read() for n in files)
    assert sorted(text.splitlines()) == sorted(['{"title": "Ünïcode ✓"}', '{"x": 1}'])
    write_chunked(spark.range(250).coalesce(1), f"{scratch}/chunks", 100)
    sizes = sorted(pq_rows for pq_rows in [spark.read.parquet(f"{scratch}/chunks/{n}").count()
                                           for n in os.listdir(f"{scratch}/chunks") if n.endswith(".parquet")])
    assert sizes == [50, 100, 100]
