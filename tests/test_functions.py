import datetime as dt

from pyspark.sql import functions as F

from medialoom.functions.arrays import map_get_or, pluck, single_or_null, size_or_zero
from medialoom.functions.responses import response_status
from medialoom.functions.text import (
    base_name, category_slug, normalize_title, raw_supplementary, snapshot_date, zero_pad,
)
from medialoom.functions.time import day_spine, from_epoch, month_spine, wall_clock


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_category_slug(spark):
    assert one(spark, category_slug, "/digitalart/paintings/", "string") == "digitalart_paintings_"
    assert one(spark, category_slug, "//a/b", "string") == "a_b"
    assert one(spark, category_slug, "/", "string") == ""
    assert one(spark, category_slug, None, "string") is None


def test_raw_supplementary_decodes_only_escaped_pairs(spark):
    def nested_text(doc):
        return spark.createDataFrame([(doc,)], "b string").select(
            raw_supplementary(F.from_json("b", "struct<r:array<string>>")["r"][0]).alias("t")
        ).first()["t"]

    assert nested_text('{"r": [{"t": "д😀 😀x"}]}') == '{"t":"д😀 😀x"}'
    # An escaped backslash before a literal 'uD83D' is text, not an escape.
    assert nested_text('{"r": [{"t": "a\\\\uD83D\\\\uDE00"}]}') == '{"t":"a\\\\uD83D\\\\uDE00"}'
    assert nested_text('{"r": [{"t": "\\\\😀"}]}') == '{"t":"\\\\😀"}'
    assert one(spark, raw_supplementary, None, "string") is None


def test_zero_pad_keeps_long_values(spark):
    assert one(spark, zero_pad, 7, "bigint") == "00007"
    assert one(spark, zero_pad, 1234567, "bigint") == "1234567"


def test_normalize_title(spark):
    assert one(spark, normalize_title, "  gamma__ray  x", "string") == "Gamma ray x"
    assert one(spark, normalize_title, "élan vital", "string") == "Élan vital"
    assert one(spark, normalize_title, "iPhone", "string") == "IPhone"


def test_base_name_and_snapshot_date(spark):
    assert one(spark, lambda c: base_name(c, "-ids.csv.gz"), "ids/2020/01/02/daily-ids.csv.gz", "string") == "daily"
    assert one(spark, snapshot_date, "x/snapshot.2015-05-01.csv.gz", "string") == dt.date(2015, 5, 1)


def test_epoch_and_wall_clock(spark):
    assert one(spark, from_epoch, "1588291200", "string") == dt.datetime(2020, 5, 1)
    assert one(spark, from_epoch, "not a number", "string") is None
    # The offset is dropped, not applied: midnight at -0700 stays midnight.
    assert one(spark, wall_clock, "2020-05-01T00:00:00-0700", "string") == dt.datetime(2020, 5, 1)


def test_spines(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 30), dt.date(2020, 2, 2))], "a date, b date")
    r = df.select(day_spine("a", "b").alias("d"), day_spine("b", "a").alias("e"), day_spine("a").alias("f"),
                  month_spine("a", "b").alias("m")).first()
    assert r["d"] == [dt.date(2020, 1, 30), dt.date(2020, 1, 31), dt.date(2020, 2, 1), dt.date(2020, 2, 2)]
    assert r["e"] == []
    assert r["f"] == [dt.date(2020, 1, 30)]
    assert r["m"] == [dt.date(2020, 1, 1), dt.date(2020, 2, 1)]


def test_array_helpers(spark):
    df = spark.createDataFrame(
        [([{"n": "a"}, {"n": "b"}], {"poster": 3}), ([], None), (None, {})],
        "arr array<struct<n:string>>, m map<string,bigint>",
    )
    r = df.select(pluck("arr", "n").alias("p"), single_or_null(pluck("arr", "n")).alias("s"),
                  size_or_zero("arr").alias("z"), map_get_or("m", "poster").alias("g")).collect()
    assert [x["p"] for x in r] == [["a", "b"], [], None]
    assert [x["s"] for x in r] == ["a", None, None]
    assert [x["z"] for x in r] == [2, 0, 0]
    assert [x["g"] for x in r] == [3, 0, 0]


def test_response_status(spark):
    # Made-up response bodies for the test.
    cases = [
        (None, '{"results": []}', "ok"),
        ("timeout", None, "timeout"),
        (None, '{"Error": "Resource not found"}', "empty"),
        (None, '{"Error": "No results for your query"}', "empty"),
        (None, '{"Error": "Not authorized"}', "unauthorized"),
        (None, '{"Error": "boom"}', "error"),
        (None, "<html>bad gateway</html>", "error"),
        (None, '{"results": [1, 2', "error"),
        (None, "[1, 2]", "error"),
        (None, None, "error"),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "transport_error string, body string")
    got = [r["s"] for r in df.select(response_status().alias("s")).collect()]
    assert got == [c for _, _, c in cases]
