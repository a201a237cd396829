import datetime as dt

from result_rows import rows
from medialoom.plans.generations import build_merged_generations


def test_old_columns_renamed_zoned_times_in_utc_index_dropped(spark):
    old = spark.createDataFrame(
        [
            ("A1", "2020-01-05T00:00:00-0800", 0, "2020", "01", "05"),
            ("A2", "2020-01-05T00:00:00+0000", 0, "2020", "01", "05"),
            ("A3", None, 0, "2020", "01", "06"),
        ],
        "deviationid string, day_of_daily_deviation string, __index_level_0__ bigint, year string, month string, day string",
    )
    new = spark.createDataFrame(
        [("B1", dt.datetime(2020, 5, 1, 0, 0), "cc-by", "2020", "05", "01")],
        "deviationid string, daily_time timestamp_ntz, license string, year string, month string, day string",
    )
    got = build_merged_generations(old, new)
    assert set(got.columns) == {"deviationid", "daily_time", "license", "generation", "featured_day"}
    assert rows(got.select("deviationid", "daily_time", "license", "generation", "featured_day")) == [
        ("A1", dt.datetime(2020, 1, 5, 8, 0), None, "old", dt.date(2020, 1, 5)),
        ("A2", dt.datetime(2020, 1, 5, 0, 0), None, "old", dt.date(2020, 1, 5)),
        ("A3", None, None, "old", dt.date(2020, 1, 6)),
        ("B1", dt.datetime(2020, 5, 1, 0, 0), "cc-by", "new", dt.date(2020, 5, 1)),
    ]


def test_zoned_instants_and_other_renames(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    old = spark.createDataFrame(
        [("A1", dt.datetime(2020, 1, 5, 8, 0), dt.datetime(2020, 2, 1, 12, 0), dt.datetime(2020, 2, 2, 1, 2))],
        "deviationid string, day_of_daily_deviation timestamp, poular_24hr_time timestamp_ntz, data timestamp_ntz",
    )
    new = spark.createDataFrame([("B1",)], "deviationid string")
    got = {r["deviationid"]: r for r in build_merged_generations(old, new).collect()}
    assert got["A1"]["daily_time"] == dt.datetime(2020, 1, 5, 8, 0)
    assert got["A1"]["popular_time"] == dt.datetime(2020, 2, 1, 12, 0)
    assert got["A1"]["stats_time"] == dt.datetime(2020, 2, 2, 1, 2)
    assert got["B1"]["daily_time"] is None and got["B1"]["generation"] == "new"
