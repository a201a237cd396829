"""Numbering of rows within groups, on inputs that several tasks share."""

from pyspark.sql import functions as F

from medialoom.operators.ordering import number_within


def test_numbers_are_exact_with_other_columns_and_without_shared_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(300_000).select(
            F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("g"),
            F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("other"),
        )
        got = number_within(rows, ["g"], ["k"])
        counts = got.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("rn").alias("d"), F.max("rn").alias("m")).collect()
        assert sum(r.n for r in counts) == 300_000 and all(r.n == r.d == r.m for r in counts)
        w = got.selectExpr("g", "rn", "k", "lag(k) over (partition by g order by rn) as before")
        assert w.filter("before > k").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
