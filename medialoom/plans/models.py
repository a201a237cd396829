"""Models over artwork data: view forecasts, tag topics and a mature-flag classifier.

All three train and score as Spark jobs.  The forecast fits a line per
artwork from sums aggregated in one pass.  Topics come from label
propagation on the bipartite tag-artwork graph, so co-occurrence counts are
used without ever emitting tag pairs.  The classifier is an MLlib pipeline
(hashed term frequencies, IDF, logistic regression) with a split that
depends only on the artwork id.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table, responses
from ..session import ensure_checkpoint_dir
from .artworks import build_latest_artwork_metadata, listing_elements
from .engagement import EDGE_SPACE, build_stats_timeseries

HORIZON_DAYS = 3


# ---------------------------------------------------------------------------
# View forecasts

def build_views_forecast(series: DataFrame, tracked: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Linear-trend forecast of views for the ``horizon`` days after each
    tracked artwork's last observation.

    Per artwork and day the highest observed views count (counters only
    grow); the least-squares line through those points is computed from
    n, sum t, sum v, sum t^2 and sum t*v, and the forecast never drops
    below the last observed value.  One point gives a flat forecast.
    """
    ids = tracked.filter(F.col("ids").isNotNull()).select(F.col("ids").alias("deviationid")).distinct()
    pts = (
        series.filter(F.col("views").isNotNull())
        .join(ids, "deviationid", "left_semi")
        .groupBy("deviationid", "obs_day").agg(F.max("views").alias("v"))
        .withColumn("t", F.unix_date("obs_day").cast("double"))
    )
    g = pts.groupBy("deviationid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("v").alias("sv"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("v")).alias("stv"),
        F.max_by(F.struct("obs_day", "v"), "obs_day").alias("last"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den > 0, (F.col("n") * F.col("stv") - F.col("st") * F.col("sv")) / den).otherwise(F.lit(0.0))
    fit = g.withColumn("slope", slope).withColumn("intercept", (F.col("sv") - F.col("slope") * F.col("st")) / F.col("n"))
    out = fit.select(
        "deviationid", "n", "slope", "intercept", "last",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    ).withColumn("forecast_day", F.date_add("last.obs_day", F.col("h")))
    trend = F.col("intercept") + F.col("slope") * F.unix_date("forecast_day").cast("double")
    return out.select(
        "deviationid", "forecast_day",
        F.greatest(trend, F.col("last.v").cast("double")).alias("views_forecast"),
        F.col("slope").alias("views_per_day"),
        F.col("n").cast("bigint").alias("n_points"),
        F.col("last.obs_day").alias("last_observed"),
    )


def views_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Views forecast for the next days of every tracked artwork."""
    log = responses(spark, root)
    tracked = read_table(spark, root, "tracked_ids")
    return build_views_forecast(build_stats_timeseries(log, tracked), tracked)


# ---------------------------------------------------------------------------
# Tag topics

def artwork_tags(metadata: DataFrame) -> DataFrame:
    """Distinct (deviationid, tag), tags trimmed and lower-cased."""
    t = metadata.select("deviationid", F.explode("tags").alias("tag")).select(
        "deviationid", F.lower(F.regexp_replace("tag", EDGE_SPACE, "")).alias("tag")
    )
    return t.filter(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct()


def build_tag_topic_clusters(pairs: DataFrame, max_rounds: int = 20) -> DataFrame:
    """Topics of tags by label propagation over (artwork, tag) pairs.

    Every tag starts as its own topic.  Each round an artwork takes the topic
    most frequent among its tags, then a tag takes the topic most frequent
    among its artworks (ties to the smallest topic name), so tags that
    often occur together end in one topic.  Topics may swap back and forth for
    ever, so from ``max_rounds`` on a tag only moves to a smaller topic name,
    which must end.
    Returns (tag, topic, topic_tags, artworks).
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    edges = pairs.checkpoint()
    labels = edges.select("tag").distinct().withColumn("topic", F.col("tag")).checkpoint()

    def most_common(df: DataFrame, key: str, value: str) -> DataFrame:
        c = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
        return c.groupBy(key).agg(F.min_by(value, F.struct((-F.col("c")).alias("nc"), F.col(value))).alias(value))

    for done in itertools.count():
        art = most_common(edges.join(labels, "tag"), "deviationid", "topic")
        new = most_common(edges.join(art, "deviationid"), "tag", "topic")
        if done >= max_rounds:
            new = new.join(labels.withColumnRenamed("topic", "old"), "tag").select("tag", F.least("topic", "old").alias("topic"))
        new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("topic", "old"), "tag").filter(F.col("topic") != F.col("old"))
        labels = new
        if changed.limit(1).count() == 0:
            break
    sizes = labels.groupBy("topic").agg(F.count(F.lit(1)).cast("bigint").alias("topic_tags"))
    counts = edges.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("artworks"))
    return labels.join(sizes, "topic").join(counts, "tag").select("tag", "topic", "topic_tags", "artworks")


def tag_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Tags grouped into topics by how often they are used on the same artworks."""
    return build_tag_topic_clusters(artwork_tags(build_latest_artwork_metadata(responses(spark, root))))


# ---------------------------------------------------------------------------
# Mature-flag classifier

TRAIN_SHARE = 8  # of 10 hash buckets


def labelled_artworks(log: DataFrame) -> DataFrame:
    """Latest metadata text of every artwork with the latest mature flag its
    listings carried (null when no listing carried one)."""
    flags = (
        listing_elements(log, "daily").unionByName(listing_elements(log, "popular"))
        .select("fetched_at", "response_id", "pos", F.col("a.deviationid").alias("deviationid"),
                F.col("a.is_mature").alias("is_mature"))
        .filter(F.col("deviationid").isNotNull() & F.col("is_mature").isNotNull())
        .groupBy("deviationid").agg(F.max_by("is_mature", F.struct("fetched_at", "response_id", "pos")).alias("is_mature"))
    )
    meta = build_latest_artwork_metadata(log).select(
        "deviationid",
        F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")),
                    F.array_join(F.coalesce("tags", F.array()), " ")).alias("text"),
    )
    return meta.join(flags, "deviationid", "left")


def build_mature_flag_classifier(data: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Train on the hash-chosen 80% of labelled artworks and score every
    artwork.  Returns (deviationid, split, is_mature, prediction,
    probability); split is train, test or unlabelled."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    bucket = F.pmod(F.xxhash64("deviationid"), F.lit(10))
    d = data.withColumn(
        "split",
        F.when(F.col("is_mature").isNull(), F.lit("unlabelled"))
        .when(bucket < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test")),
    ).withColumn("label", F.col("is_mature").cast("double"))
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train = d.filter(F.col("split") == "train")
    model = pipe.fit(train)
    scored = model.transform(d)
    return scored.select(
        "deviationid", "split", "is_mature",
        (F.col("prediction") == 1.0).alias("prediction"),
        F.get(vector_to_array("probability"), 1).alias("probability"),
    )


def mature_flag_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted mature flag of every artwork from its tags, title and description."""
    return build_mature_flag_classifier(labelled_artworks(responses(spark, root)))
