import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from medialoom.plans.artworks import build_daily_artworks
from medialoom.streaming.jobs import (
    read_due_dates,
    run_available,
    start_tracked_ids_stream,
    stream_table,
)

from result_rows import rows


def land_in_parts(spark, df, folder, parts, seed=1):
    """Write ``df`` as several files, one per part, in a shuffled order."""
    os.makedirs(folder, exist_ok=True)
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i, p in enumerate(order):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{i}")
        for name in os.listdir(f"{folder}/tmp{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/tmp{i}/{name}", f"{folder}/part-{i:03d}.parquet")


def test_tracked_ids_stream_equals_batch(spark, scratch):
    d = dt.date(2020, 3, 1)
    ids = spark.createDataFrame(
        [(d, "daily", "a"), (d, "daily", "a"), (d, "daily", None), (d + dt.timedelta(1), "popular-24hr", " a"),
         (d, "daily", "b")],
        "list_date date, source_list string, ids string",
    )
    land = f"{scratch}/in"
    land_in_parts(spark, ids, land, 3)
    q = start_tracked_ids_stream(stream_table(spark, land, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/chk")
    run_available(q)
    # The same list landed again changes nothing after de-duplication.
    land_in_parts(spark, ids, f"{scratch}/in2", 1)
    os.rename(f"{scratch}/in2/part-000.parquet", f"{land}/part-900.parquet")
    run_available(start_tracked_ids_stream(stream_table(spark, land), f"{scratch}/out", f"{scratch}/chk"))
    want = sorted(
        {(r[0] + dt.timedelta(k), r[1], r[2]) for r in ids.collect() if r[2] is not None for k in (1, 2, 3)}
    )
    assert rows(read_due_dates(spark, f"{scratch}/out")) == want


def _responses():
    # Made-up daily listings and metadata; day 1 arrives after day 2, its
    # metadata in another file than its listing, and one response twice.
    t = dt.datetime(2020, 3, 5, 10)
    art = lambda i, title: {"deviationid": f"d{i}", "title": title, "published_time": "1583020800",
                            "author": {"userid": "u1", "username": "x"}, "daily_deviation": {"time": "2020-03-01T00:00:00-0800"}}
    meta = lambda ids: json.dumps({"metadata": [{"deviationid": f"d{i}", "description": "", "tags": [{"tag_name": "Sky"}],
                                                 "stats": {"views": 5}} for i in ids]})
    rows_ = [
        (1, "r1", "daily", "2020-03-02", 0, None, None, None, t, None, json.dumps({"results": [art(3, "c")]})),
        (2, "r1", "metadata", "2020-03-02", 1, None, None, None, t, None, meta([3])),
        (3, "r2", "daily", "2020-03-01", 0, None, None, None, t + dt.timedelta(hours=1), None,
         json.dumps({"results": [art(1, "a"), art(2, "b")]})),
        (4, "r2", "metadata", "2020-03-01", 1, None, None, None, t + dt.timedelta(hours=1), None, meta([1])),
        (5, "r3", "daily", "2020-03-01", 0, None, None, None, t + dt.timedelta(hours=2), None,
         json.dumps({"results": [art(1, "a2")]})),
        (6, "r3", "metadata", "2020-03-01", 1, None, None, None, t + dt.timedelta(hours=2), None, meta([2])),
        (7, "r3", "daily", "2020-03-03", 0, None, None, None, t, "timeout", None),
    ]
    return rows_ + [rows_[2]]
