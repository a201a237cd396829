"""Movie and series catalogs from catalog-API documents in the response log.

Seeds are joined to the latest ok document per title; documents that cannot
be flattened are returned as rejects with a reason instead of failing the run.
Series are enriched with image counts and episode counts of the same run by
left joins on (run_id, id), and all per-title work is grouped by title, so a
title's pages never need more than one task's memory beyond its own episodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.arrays import count_where, map_get_or, pluck, single_or_null, size_or_zero
from ..functions.responses import response_status
from ..functions.text import raw_supplementary, replace_prefix
from ..functions.time import parse_timestamp
from ..lake import read_table, responses
from ..operators.json_fields import with_json_digests
from ..operators.ordering import latest_by, number_within
from .artworks import run_times

API_MOVIE_PREFIX = "https://api.example.org/movies/"
SITE_MOVIE_PREFIX = "https://www.example.org/movies/"

IMAGE_KINDS = ("fanart", "poster", "season", "seasonwide", "series")

MOVIE_COLUMNS = [
    "id_tvdb", "runtime", "title", "release_date", "language", "id_imdb", "genres", "url",
    "num_genres", "num_translation", "num_artworks", "num_background", "num_poster", "num_icon",
    "num_actors", "num_directors", "num_writers", "num_producers", "scrapedate",
]

SERIES_TEXT = [
    "seriesId", "seriesName", "aliases", "season", "status", "network", "networkId", "runtime",
    "language", "genre", "lastUpdated", "airsDayOfWeek", "airsTime", "rating", "imdbId",
]


# A seed is an integer when its trimmed text is digits, optionally with a
# zero fraction ("300306.0", as ids come out of float-typed exports).
INTEGER_SEED = r"^[+-]?[0-9]+(\.0*)?$"


def seed_id(value: str = "seed_value") -> Column:
    """The integer a seed value denotes, or NULL when it is not an integer."""
    v = F.trim(F.col(value))
    return F.when(v.rlike(INTEGER_SEED), F.regexp_extract(v, r"^[+-]?[0-9]+", 0).try_cast("bigint"))


def seed_ids(seeds: DataFrame, seed_list: str) -> DataFrame:
    """Distinct integer seeds of a list; padded values are trimmed, others ignored."""
    return (
        seeds.filter(F.col("seed_list") == seed_list)
        .select(seed_id().alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


def latest_documents(
    log: DataFrame, endpoint: str, wanted: DataFrame | None = None, ok_only: bool = True,
    values: Sequence[str] = ("run_id", "body", "status", "fetched_at", "response_id"),
) -> DataFrame:
    """Latest response per title id (fetched_at, response_id) with its status.

    Titles outside ``wanted`` are dropped before anything is grouped, so their
    bodies don't travel; nor do those of all titles if ``values`` has no body.
    """
    r = log.filter(F.col("endpoint") == endpoint).select(
        F.col("scope").try_cast("bigint").alias("id"), "run_id", "fetched_at", "response_id", "body",
        response_status().alias("status"),
    ).filter(F.col("id").isNotNull())
    if ok_only:
        r = r.filter(F.col("status") == "ok")
    if wanted is not None:
        r = r.join(wanted, "id", "left_semi")
    return latest_by(r, ["id"], ["fetched_at", "response_id"], values)


# ---------------------------------------------------------------------------
# Movies

def _movie_docs(log: DataFrame, seeds: DataFrame) -> DataFrame:
    docs = latest_documents(log, "movie", seed_ids(seeds, "movies"))
    return docs.join(run_times(log), "run_id").select(
        "id", "run_id", "run_ts", F.from_json("body", schemas.MOVIE)["data"].alias("d")
    )


def _movie_reason(d: str = "d"):
    tr = F.col(f"{d}.translations")
    rid = F.col(f"{d}.remoteids")
    rd = F.col(f"{d}.release_dates")
    first_date = F.array_min(pluck(rd, "date"))
    missing = F.lit(False)
    for f in ("artworks", "translations", "genres", "remoteids", "people", "url"):
        missing = missing | F.col(f"{d}.{f}").isNull()
    return (
        F.when(missing, F.lit("missing_field"))
        .when(count_where(tr, lambda t: t["is_primary"]) > 1, F.lit("two_primary"))
        .when(count_where(rid, lambda r: r["id"].startswith("tt")) > 1, F.lit("two_imdb"))
        .when(F.coalesce(F.size(rd), F.lit(0)) <= 0, F.lit("no_release_date"))
        .when(
            first_date.isNull() | (F.trim(first_date) == "") | parse_timestamp(first_date).isNull(),
            F.lit("bad_release_date"),
        )
    )


def build_movie_rejects(log: DataFrame, seeds: DataFrame) -> DataFrame:
    docs = _movie_docs(log, seeds)
    return docs.select(F.col("id").alias("id_tvdb"), _movie_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def movie_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Movies dropped from the catalog, with the first reason that applies."""
    return build_movie_rejects(responses(spark, root), read_table(spark, root, "crawl_seeds"))


def flatten_movie(docs: DataFrame) -> DataFrame:
    """One select over the parsed document: primary translation, earliest
    release, external id, genre names and the ten counts."""
    d = "d"
    primary = F.filter(F.col(f"{d}.translations"), lambda t: t["is_primary"])
    imdb = F.filter(pluck(f"{d}.remoteids", "id"), lambda i: i.startswith("tt"))
    arts = F.col(f"{d}.artworks")
    people = F.col(f"{d}.people")
    return docs.select(
        F.col("id").alias("id_tvdb"),
        F.col(f"{d}.runtime").alias("runtime"),
        single_or_null(primary)["name"].alias("title"),
        parse_timestamp(F.array_min(pluck(f"{d}.release_dates", "date"))).alias("release_date"),
        single_or_null(primary)["language"].alias("language"),
        single_or_null(imdb).alias("id_imdb"),
        pluck(f"{d}.genres", "name").alias("genres"),
        replace_prefix(F.col(f"{d}.url"), API_MOVIE_PREFIX, SITE_MOVIE_PREFIX).alias("url"),
        size_or_zero(f"{d}.genres").alias("num_genres"),
        size_or_zero(f"{d}.translations").alias("num_translation"),
        size_or_zero(arts).alias("num_artworks"),
        count_where(arts, lambda a: a["artwork_type"] == "Background").alias("num_background"),
        count_where(arts, lambda a: a["artwork_type"] == "Poster").alias("num_poster"),
        count_where(arts, lambda a: a["artwork_type"] == "Icon").alias("num_icon"),
        *[size_or_zero(people[r]).alias(f"num_{r}") for r in ("actors", "directors", "writers", "producers")],
        F.col("run_ts").alias("scrapedate"),
    )


def build_movie_catalog(log: DataFrame, seeds: DataFrame) -> DataFrame:
    docs = _movie_docs(log, seeds).filter(_movie_reason().isNull())
    return flatten_movie(docs).select(*MOVIE_COLUMNS)


def movie_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Flat movie table for seeded ids from their latest ok document."""
    return build_movie_catalog(responses(spark, root), read_table(spark, root, "crawl_seeds"))


def build_movie_artwork_type_counts(log: DataFrame) -> DataFrame:
    docs = latest_documents(log, "movie").select(
        "id", F.explode(F.from_json("body", schemas.MOVIE)["data"]["artworks"]).alias("a")
    )
    return docs.groupBy(F.col("id").alias("id_tvdb"), F.col("a.artwork_type").alias("artwork_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def movie_artwork_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count of each exact artwork type per movie from its latest document."""
    return build_movie_artwork_type_counts(responses(spark, root))


# ---------------------------------------------------------------------------
# Series, images and episodes

def _series_runs(log: DataFrame) -> DataFrame:
    """(run_id, id) pairs that have a series response in the run."""
    return (
        log.filter(F.col("endpoint") == "series")
        .select("run_id", F.col("scope").try_cast("bigint").alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


def build_series_image_counts(log: DataFrame) -> DataFrame:
    imgs = log.filter((F.col("endpoint") == "images") & (response_status() == "ok")).select(
        "run_id", F.col("scope").try_cast("bigint").alias("id"), "seq", "response_id",
        F.from_json("body", schemas.IMAGES)["data"].alias("m"),
    )
    latest = latest_by(imgs, ["run_id", "id"], ["seq", "response_id"], ["m"])
    out = _series_runs(log).join(latest, ["run_id", "id"], "left")
    return out.select(
        "run_id", "id",
        *[F.coalesce(map_get_or("m", k, 0), F.lit(0)).cast("bigint").alias(f"img_{k}") for k in IMAGE_KINDS],
    )


def series_image_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five image counts per series and run, 0 when absent or failed."""
    return build_series_image_counts(responses(spark, root))


def _episode_pages(log: DataFrame, value: Column) -> DataFrame:
    """Counted episode pages: ``value`` of the latest ok response per (run,
    series, page), taken from ``doc`` before anything is grouped."""
    ep = log.filter((F.col("endpoint") == "episodes") & (response_status() == "ok")).select(
        "run_id", F.col("scope").try_cast("bigint").alias("id"), "page", "seq", "response_id", "fetched_at",
        F.from_json("body", schemas.EPISODES).alias("doc"),
    ).filter(F.col("id").isNotNull() & F.col("page").isNotNull()).withColumn("value", value).drop("doc")
    return latest_by(ep, ["run_id", "id", "page"], ["seq", "response_id"], ["response_id", "value"])


def _first_page_succeeded() -> Column:
    """A crawl ends at page 1 if that never succeeds; later pages then count for nothing."""
    return F.max(F.col("page") == 1).alias("first_page")


def build_episode_counts(log: DataFrame) -> DataFrame:
    pages = _episode_pages(log, F.coalesce(F.size("doc.data"), F.lit(0)))
    sums = pages.groupBy("run_id", "id").agg(
        F.sum("value").cast("bigint").alias("num_episodes"), _first_page_succeeded()
    ).filter("first_page").drop("first_page")
    return _series_runs(log).join(sums, ["run_id", "id"], "left").select(
        "run_id", "id", F.coalesce("num_episodes", F.lit(0)).cast("bigint").alias("num_episodes")
    )


def episode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Episodes fetched per series and run, summed over successful pages."""
    return build_episode_counts(responses(spark, root))


def build_episode_documents(log: DataFrame) -> DataFrame:
    pages = _episode_pages(log, F.col("doc.data"))
    filled = F.when(F.size("value") > 0, F.struct("page", F.col("value").alias("data")))
    docs = pages.groupBy("run_id", "id").agg(
        F.array_sort(F.collect_list(filled)).alias("p"), _first_page_succeeded()
    ).filter("first_page and size(p) > 0")
    return docs.select("run_id", "id", F.flatten("p.data").alias("episodes")).select(
        "run_id", "id", F.size("episodes").cast("bigint").alias("n_episodes"),
        F.transform("episodes", raw_supplementary).alias("episodes"),
    )


def episode_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per series and run: fetched episodes in page order."""
    return build_episode_documents(responses(spark, root))


def _whole_number(text: str) -> Column:
    return F.when(F.col(text).rlike(r"\A-?[0-9]+\z"), F.col(text).try_cast("bigint"))


def build_episode_catalog(log: DataFrame) -> DataFrame:
    """The latest delivered state of every episode of every series.

    Episodes come from the pages that ``build_episode_counts`` counts, in all
    runs. A crawl replaces those it delivers and leaves the others, so an
    interrupted crawl loses none. Elements without an integer id are skipped.
    """
    pages = _episode_pages(log, F.struct("fetched_at", F.col("doc.data").alias("data")))
    whole = pages.groupBy("run_id", "id").agg(_first_page_succeeded()).filter("first_page").join(_series_runs(log), ["run_id", "id"], "left_semi")
    elements = pages.join(whole, ["run_id", "id"], "left_semi").select(
        "run_id", F.col("id").alias("series_id"), "response_id", "value.fetched_at", F.posexplode("value.data").alias("pos", "element")
    ).filter(F.col("element").startswith("{"))
    episodes = elements.withColumn("e", F.from_json("element", schemas.EPISODE)).select(
        "run_id", "series_id", "fetched_at", "response_id", "pos", _whole_number("e.id").alias("id"),
        *[_whole_number(f"e.{c}").alias(c) for c in ("airedSeason", "airedEpisodeNumber")], "e.episodeName",
        F.when(F.col("e.firstAired").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("e.firstAired").try_cast("date")).alias("firstAired"),
        "e.overview",
    ).filter(F.col("id").isNotNull())
    fields = ["airedSeason", "airedEpisodeNumber", "episodeName", "firstAired", "overview"]
    # Per run first, so that runs are counted without carrying texts through a distinct count.
    order = ["fetched_at", "response_id", "pos"]
    per_run = latest_by(episodes, ["series_id", "id", "run_id"], order, [*order, *fields])
    return latest_by(
        per_run, ["series_id", "id"], order, [*fields, F.col("fetched_at").alias("last_seen")], [F.count(F.lit(1)).alias("runs")]
    ).select("series_id", "id", *fields, "runs", "last_seen")


def episode_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per episode of every crawled series."""
    return build_episode_catalog(responses(spark, root))


def build_catalog_history(log: DataFrame) -> DataFrame:
    """Every version of each movie and series document, and what changed in it.

    Documents are compared by digests of their top-level fields, so bodies are
    read once and never shuffled. A title has one document per crawl; its few
    digests are put in order of time.
    """
    docs = log.filter(F.col("endpoint").isin("movie", "series") & (response_status() == "ok")).select(
        "endpoint", "scope", "fetched_at", "response_id", "body"
    )
    states = with_json_digests(docs, "data").filter(F.col("digests").isNotNull()).dropDuplicates(["response_id"])
    title = ["endpoint", "scope"]
    in_time = Window.partitionBy(*title).orderBy("fetched_at", "response_id")
    before = F.lag("digests").over(in_time)
    turned = states.withColumn("before", before).withColumn("starts", ~F.col("before").eqNullSafe(F.col("digests")))
    numbered = turned.withColumn("version", F.sum(F.col("starts").cast("int")).over(in_time))
    changed = F.concat(F.array_except("digests", "before"), F.array_except("before", "digests"))
    keys = F.array_sort(F.array_distinct(F.transform(changed, lambda c: c["key"])))
    start = F.struct("response_id", F.col("fetched_at").alias("valid_from"), F.coalesce(keys, F.array().cast("array<string>")).alias("changed"))
    versions = numbered.groupBy(*title, "version").agg(
        F.max(F.when(F.col("starts"), start)).alias("v"), F.count(F.lit(1)).alias("responses")
    )
    following = F.lead("v.valid_from").over(Window.partitionBy(*title).orderBy("version"))
    return versions.select(*title, "v.response_id", "v.valid_from", following.alias("valid_to"), "responses", "v.changed")


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each movie and series document over all crawls."""
    return build_catalog_history(responses(spark, root))


def build_episode_page_gaps(log: DataFrame) -> DataFrame:
    allp = log.filter(F.col("endpoint") == "episodes").select(
        "run_id", F.col("scope").try_cast("bigint").alias("id"), "page", "seq", "response_id",
        (response_status() == "ok").alias("ok"),
        F.from_json("body", schemas.EPISODES)["links"]["last"].alias("last"),
    ).filter(F.col("id").isNotNull())
    order = F.struct("seq", "response_id")
    g = allp.groupBy("run_id", "id").agg(
        F.max_by(F.when(F.col("ok") & (F.col("last") > 1), F.col("last")),
                 F.when(F.col("ok") & (F.col("last") > 1), order)).alias("bound"),
        F.max(F.when(F.col("ok") & (F.col("page") == 1), 1).otherwise(0)).alias("first_ok"),
    )
    expected = g.select(
        "run_id", "id",
        F.explode(
            F.when(F.col("first_ok") == 0, F.array(F.lit(1).cast("bigint"))).otherwise(
                F.sequence(F.lit(1).cast("bigint"), F.coalesce("bound", F.lit(1)).cast("bigint"))
            )
        ).alias("page"),
    )
    ok_pages = allp.filter("ok").select("run_id", "id", "page").distinct()
    return expected.join(ok_pages, ["run_id", "id", "page"], "left_anti")


def episode_page_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Expected episode pages never fetched successfully, per series and run."""
    return build_episode_page_gaps(responses(spark, root))


def _series_docs(log: DataFrame, seeds: DataFrame) -> DataFrame:
    docs = latest_documents(log, "series", seed_ids(seeds, "series"))
    return docs.join(run_times(log), "run_id").select(
        "id", "run_id", "run_ts", F.from_json("body", schemas.SERIES)["data"].alias("d")
    )


def _blank(c):
    return c.isNull() | (F.trim(c) == "")


def _series_reason():
    fa = F.col("d.firstAired")
    ad = F.col("d.added")
    return (
        F.when(F.col("d.aliases").isNull(), F.lit("null_aliases"))
        .when(F.col("d.genre").isNull(), F.lit("null_genre"))
        .when(~_blank(fa) & F.trim(fa).try_cast("date").isNull(), F.lit("bad_firstAired"))
        .when(~_blank(ad) & parse_timestamp(F.trim(ad)).isNull(), F.lit("bad_added"))
    )


def build_series_rejects(log: DataFrame, seeds: DataFrame) -> DataFrame:
    return _series_docs(log, seeds).select("id", _series_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def series_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Series dropped from the catalog with the first reason that applies."""
    return build_series_rejects(responses(spark, root), read_table(spark, root, "crawl_seeds"))


def build_series_catalog(log: DataFrame, seeds: DataFrame) -> DataFrame:
    docs = _series_docs(log, seeds).filter(_series_reason().isNull())
    flat = docs.select(
        "id", "run_id",
        *[F.col(f"d.{c}").alias(c) for c in SERIES_TEXT[:5]],
        F.when(_blank(F.col("d.firstAired")), None).otherwise(parse_timestamp(F.trim("d.firstAired"))).alias("firstAired"),
        *[F.col(f"d.{c}").alias(c) for c in SERIES_TEXT[5:]],
        F.when(_blank(F.col("d.added")), None).otherwise(parse_timestamp(F.trim("d.added"))).alias("added"),
        F.col("d.siteRating").alias("siteRating"),
        F.col("d.siteRatingCount").alias("siteRatingCount"),
        F.col("d.slug").alias("slug"),
        F.col("run_ts").alias("scrapedate"),
    )
    imgs = build_series_image_counts(log)
    eps = build_episode_counts(log)
    out = flat.join(imgs, ["run_id", "id"], "left").join(eps, ["run_id", "id"], "left")
    cols = ["id", "seriesId", "seriesName", "aliases", "season", "status", "firstAired", "network",
            "networkId", "runtime", "language", "genre", "lastUpdated", "airsDayOfWeek", "airsTime",
            "rating", "imdbId", "added", "siteRating", "siteRatingCount", "slug", "scrapedate"]
    counts = [f"img_{k}" for k in IMAGE_KINDS] + ["num_episodes"]
    return out.select(*cols, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Flat series table with image and episode counts of the series' run."""
    return build_series_catalog(responses(spark, root), read_table(spark, root, "crawl_seeds"))


def build_series_catalog_chunks(catalog: DataFrame, size: int = 100) -> DataFrame:
    """Output-file chunks of at most ``size`` series in id order, labelled first-last."""
    numbered = number_within(catalog.select("id"), [], ["id"], "n")
    numbered = numbered.withColumn("chunk", F.floor((F.col("n") - 1) / size).cast("bigint"))
    bounds = numbered.groupBy("chunk").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    return numbered.join(bounds, "chunk").select(
        "id", "chunk", F.concat_ws("-", F.col("lo").cast("string"), F.col("hi").cast("string")).alias("label")
    )


def series_catalog_chunks(spark: SparkSession, root: str) -> DataFrame:
    return build_series_catalog_chunks(series_catalog(spark, root))


def build_catalog_coverage(seeds: DataFrame, log: DataFrame) -> DataFrame:
    """Per seed list: seeds with an ok document, a failed one, none, or an invalid value."""
    parts = []
    for seed_list, endpoint in (("movies", "movie"), ("series", "series")):
        ids = seed_ids(seeds, seed_list)
        latest = latest_documents(log, endpoint, ids, ok_only=False, values=["status"])
        outcome = ids.join(latest, "id", "left").select(
            F.lit(seed_list).alias("seed_list"), F.coalesce("status", F.lit("never")).alias("outcome")
        )
        invalid = (
            seeds.filter((F.col("seed_list") == seed_list) & seed_id().isNull())
            .select("seed_value").distinct()
            .select(F.lit(seed_list).alias("seed_list"), F.lit("invalid_seed").alias("outcome"))
        )
        parts += [outcome, invalid]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("seed_list", "outcome").agg(F.count(F.lit(1)).cast("bigint").alias("seeds"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    return build_catalog_coverage(read_table(spark, root, "crawl_seeds"), responses(spark, root))
