"""Command line: run one publishing job into storage.

    python -m medialoom tsv --root /data/raw --out /data/curated/tsv
    spark-submit --py-files medialoom.zip medialoom/__main__.py daily \
        --root s3a://lake/raw --out s3a://lake/curated/daily --start 2020-05-01 --end 2020-05-03

(``medialoom.zip`` is the package folder zipped, so executors can import it.)

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
executors and ``spark.checkpoint.dir`` are whatever the submit command or the
cluster defaults set.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

JOBS = {
    "daily": "publish_daily",
    "popular": "publish_popular",
    "refresh": "publish_refresh_stats",
    "series-ts": "publish_stats_timeseries",
    "movies": "publish_movies",
    "series": "publish_series",
    "tsv": "publish_tsv_snapshots",
    "pageviews": "publish_pageviews",
    "pagecounts": "publish_pagecounts",
    "raw": "publish_raw_archive",
    "links": "publish_link_history",
    "link-snapshots": "publish_link_snapshots",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="medialoom", description="Run one publishing job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--out", required=True, help="output folder of the job")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first featured day (daily only)")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="last featured day (daily only)")
    parser.add_argument("--timeranges", help="comma-separated popular time ranges (popular only)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from medialoom.plans import publish

    spark = SparkSession.builder.appName(f"medialoom-{args.job}").getOrCreate()
    fn = getattr(publish, JOBS[args.job])
    if args.job == "daily":
        result = fn(spark, args.root, args.out, args.start, args.end)
    elif args.job == "popular" and args.timeranges:
        result = fn(spark, args.root, args.out, tuple(args.timeranges.split(",")))
    else:
        result = fn(spark, args.root, args.out)
    if result:
        print(f"{args.job}: {result}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
