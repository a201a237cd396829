"""Matches between sources on made-up records, with rows worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from medialoom.functions.text import percent_decoded
from medialoom.plans import matching


def test_percent_decoding(spark):
    texts = {
        "A%20b": "A b", "%C3%A9t%c3%a9+1": "été+1", "%C3": "%C3", "%C3é%20": "%C3é%20", "100%": "100%", "%zz%41": "%zzA", "%%41%4": "%A%4",
        "%F0%9F%98%80": "😀", "%ED%A0%80": "%ED%A0%80", "%C0%80": "%C0%80", "plain": "plain", "": "", "%0A": "\n", "a\n%41": "a\nA", None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", percent_decoded("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts


def test_movies_find_their_title_records(spark):
    movies = spark.createDataFrame([
        (1, "tt0012", "Any", dt.datetime(2001, 1, 1)), (2, "tt99", " the  SEA\t", dt.datetime(1999, 5, 1)), (3, None, "Été", dt.datetime(1999, 5, 1)),
        (4, "nm12", None, dt.datetime(1999, 5, 1)), (5, None, "The Sea", None), (6, "tt12x", "  ", dt.datetime(1999, 1, 1)), (7, None, "ete", dt.datetime(1999, 1, 1)),
    ], "id_tvdb long, id_imdb string, title string, release_date timestamp_ntz")
    old, new = dt.date(2020, 3, 1), dt.date(2020, 3, 15)
    basics = ["tconst\tprimaryTitle\tstartYear", "tt12\tTwelve\t1990", "tt000012\tThe sea\t1999", "tt7\tThe Sea\t1999", "tt8\tÉTÉ\t1999",
              "tt7\tTHE SEA\t1999", "tt9\t\\N\t1999", "tt10\t\t1999", "tt11\tThe Sea", "tt13\tThe Sea\t19x9"]
    ratings = ["tconst\taverageRating\tnumVotes", "tt12\t5.5\t10", "tt12\t6.5\tn/a", "tt000012\tn/a\t3", "tt8\t9\t8"]
    lines = [("title.basics", new, k, line) for k, line in enumerate(basics)] + [("title.ratings", old, k, line) for k, line in enumerate(ratings)]
    lines += [("title.basics", old, 0, basics[0]), ("title.basics", old, 1, "tt99\tGone\t1999")]
    tsv = spark.createDataFrame(lines, "dataset string, drop_date date, line_no long, line string")
    assert {tuple(r) for r in matching.build_movie_title_links(movies, tsv).collect()} == {
        (1, "tt12", "id", 6.5, None), (1, "tt000012", "id", None, 3),
        (2, "tt000012", "title_year", None, 3), (2, "tt7", "title_year", None, None), (3, "tt8", "title_year", 9.0, 8),
        *((movie, None, "none", None, None) for movie in (4, 5, 6, 7)),
    }


def test_attention_joins_views_and_edits(spark):
    views = spark.createDataFrame([
        ("2020-01", "en", "main_Page", 5, 2), ("2020-01", "en.m", "Main%20Page", 1, 1), ("2020-01", "EN", "Main_Page", 9, 1), ("2020-02", "fr", "x", 1, 1),
        ("2020-01", "it", "Main_Page", 3, 1), ("2020-01", "de", "%FF", 4, 1), ("2020-01", "en", "Unknown", 4, 1),
    ], "month string, project string, title string, views long, n long")
    edit = lambda wiki, title, month, user: (wiki, title, dt.datetime(2020, month, 3), user)
    revs = spark.createDataFrame([
        edit("enwiki", "Main Page", 1, "a"), edit("enwiki", "main Page", 1, "a"), edit("enwiki", "Main Page", 2, "b"), edit("enwiki", "Main Page", 3, "b"),
        edit("itwiki", "Other", 2, "c"), edit("dewiki", "%FF", 5, "d"),
    ], "wiki string, page_title string, revision_timestamp timestamp, user_username string")
    assert {tuple(r) for r in matching.build_page_attention_monthly(views, revs).collect()} == {
        ("enwiki", "2020-01", "Main Page", 11, 2, 1), ("enwiki", "2020-02", "Main Page", 0, 1, 1),
        ("itwiki", "2020-02", "Other", 0, 1, 1), ("dewiki", "2020-01", "%FF", 4, 0, 0),
    }
