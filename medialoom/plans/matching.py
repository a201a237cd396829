"""Tables matched across sources that name the same things differently:
catalog movies with title records, page views with page edits, and the
traffic archives of different years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_title, percent_decoded
from ..lake import read_table, responses
from ..sources.text_tables import COUNT_PATTERN, NUMBER_PATTERN, latest_tsv_records
from .archives import ingest_pageviews, pagecount_ingest
from .catalog import build_movie_catalog
from .links import revisions

# Traffic projects, desktop and mobile, and the wiki whose pages they count.
WIKI_PROJECTS = {
    "en": "enwiki", "en.m": "enwiki", "it": "itwiki", "it.m": "itwiki", "de": "dewiki", "de.m": "dewiki",
}


def _title_number(c: str) -> Column:
    """The digits after 'tt' without leading zeros; null for other ids."""
    return F.nullif(F.regexp_extract(c, r"\Att0*([0-9]+)\z", 1), F.lit(""))


def _title_key(c: str) -> Column:
    """A title without regard to case, outer blanks and the length of blanks; null if blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(c), r"\s+", " ")), F.lit(""))


def build_movie_title_links(movies: DataFrame, tsv: DataFrame) -> DataFrame:
    """Title records and ratings of each movie, by external id or else by name.

    A movie's external id decides first. Only movies whose id leads to no record
    are matched by title and year of release. Every matching record gives a
    row, and a movie without any gives one row without a record.
    """
    records = latest_tsv_records(tsv, "title.basics", "tconst", ["primaryTitle", "startYear"]).select(
        "tconst", _title_number("tconst").alias("number"), _title_key("primaryTitle").alias("name"),
        F.when(F.col("startYear").rlike(COUNT_PATTERN), F.col("startYear").try_cast("int")).alias("year"),
    )
    wanted = movies.select(
        "id_tvdb", _title_number("id_imdb").alias("number"), _title_key("title").alias("name"), F.year("release_date").alias("year")
    )
    by_id = wanted.join(records.select("number", "tconst"), "number", "left").select("id_tvdb", "name", "year", "tconst")
    found = by_id.filter(F.col("tconst").isNotNull()).select("id_tvdb", "tconst", F.lit("id").alias("match"))
    others = by_id.filter(F.col("tconst").isNull()).drop("tconst").join(records.select("name", "year", "tconst"), ["name", "year"], "left")
    rest = others.select("id_tvdb", "tconst", F.when(F.col("tconst").isNull(), "none").otherwise("title_year").alias("match"))
    ratings = latest_tsv_records(tsv, "title.ratings", "tconst", ["averageRating", "numVotes"]).select(
        "tconst", F.when(F.col("averageRating").rlike(NUMBER_PATTERN), F.col("averageRating").try_cast("double")).alias("rating"),
        F.when(F.col("numVotes").rlike(COUNT_PATTERN), F.col("numVotes").try_cast("bigint")).alias("votes"),
    )
    return found.unionByName(rest).join(ratings, "tconst", "left").select("id_tvdb", "tconst", "match", "rating", "votes")


def movie_title_links(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies linked to title records and ratings of the latest drops."""
    movies = build_movie_catalog(responses(spark, root), read_table(spark, root, "crawl_seeds"))
    return build_movie_title_links(movies, read_table(spark, root, "tsv_lines"))


def build_page_attention_monthly(views: DataFrame, revs: DataFrame) -> DataFrame:
    """Monthly views beside edits for each title that a wiki's pages have had.

    Titles of both sides are brought to the wiki's own form, and those of views
    are percent-decoded first. Months are those with any views. Views are summed
    by title as written before they are decoded, so each spelling is decoded once.
    """
    page = ["wiki", "month", "title"]
    wikis = F.create_map(*[F.lit(x) for pair in WIKI_PROJECTS.items() for x in pair])
    spellings = views.select(F.try_element_at(wikis, "project").alias("wiki"), "month", "title", (F.col("views") * F.col("n")).alias("v")).filter(
        F.col("wiki").isNotNull()
    ).groupBy(*page).agg(F.sum("v").alias("v"))
    viewed = spellings.withColumn("title", normalize_title(percent_decoded("title"))).groupBy(*page).agg(F.sum("v").alias("views"))
    edits = revs.select("wiki", F.date_format("revision_timestamp", "yyyy-MM").alias("month"), normalize_title("page_title").alias("title"), "user_username")
    titles = edits.select("wiki", "title").distinct()
    edited = edits.join(views.select("month").distinct(), "month", "left_semi").groupBy(*page).agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("user_username").alias("editors")
    )
    known = viewed.join(titles, ["wiki", "title"], "left_semi")
    both = known.join(edited, page, "full")
    return both.select(*page, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("views", "edits", "editors")])


def page_attention_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly views and edits of every wiki page title."""
    return build_page_attention_monthly(ingest_pageviews(spark, root), revisions(spark, root))


def build_view_history(pageviews: DataFrame, pagecounts: DataFrame) -> DataFrame:
    """Monthly views of every title in one series from both traffic archives.

    A month comes from page views if there are any, else from page counts. A
    count file chosen for several languages is read once. ``views_per_file``
    divides by the files landed for the month, so months with few files compare.
    """
    row = ["source", "month", "file", "project", "title"]
    recent = pageviews.select(F.lit("pageviews").alias("source"), "month", F.col("source_file").alias("file"), "project", "title", "views", "n")
    # One row per file: as small as the file listings.
    languages = pagecounts.groupBy("month", "file").agg(F.min("lang").alias("lang"))
    older = pagecounts.join(languages, ["month", "file", "lang"], "left_semi").join(pageviews.select("month").distinct(), "month", "left_anti").select(
        F.lit("pagecounts").alias("source"), "month", "file", "project", "title", "views", "n"
    )
    exact = F.col("views").cast("decimal(38,0)") * F.col("n")
    spellings = recent.unionByName(older).groupBy(*row).agg(F.sum(exact.cast("decimal(38,0)")).alias("views"))
    landed = spellings.groupBy("source", "month").agg(F.count_distinct("file").alias("landed"))
    per_file = spellings.withColumn("title", normalize_title(percent_decoded("title"))).groupBy(*row).agg(F.sum("views").alias("views"))
    totals = per_file.groupBy("source", "month", "project", "title").agg(
        F.sum("views").cast("decimal(38,0)").alias("views"), F.count(F.lit(1)).alias("files")
    )
    return totals.join(landed, ["source", "month"]).select(
        "month", "project", "title", "source", "views", "files", (F.col("views").cast("double") / F.col("landed")).alias("views_per_file")
    )


def view_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly views of every title, joined from both traffic archives."""
    return build_view_history(ingest_pageviews(spark, root), pagecount_ingest(spark, root))
