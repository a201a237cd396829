"""Texts and tables that are odd, but must not stop a job. All texts are made up."""

import time

import pytest

from medialoom.llm import decontamination, jaccard_join, packing, personal_data

MILLION = 1_000_000


@pytest.mark.parametrize("text", ["1" * MILLION, "1." * MILLION, "a" * MILLION + ",b@c", "a@" * MILLION, "+1 " * MILLION, " " * MILLION, "a@b.c" + "-" * MILLION])
def test_personal_data_takes_time_in_proportion(text):
    start = time.process_time()
    personal_data.personal_spans(text)
    assert time.process_time() - start < 10


def test_very_long_blanks_are_tokenized():
    tokenizer = packing.Tokenizer.from_file()
    assert len(tokenizer("a" + " " * 1_200_000 + "b")) > 2
    assert tokenizer("some words") == tokenizer.encoding.encode("some words")


def test_stages_keep_columns_of_any_name(spark):
    names = ["spans", "terms", "_key", "hits", "items", "n_words", "row", "_row", "_bits", "key", "a.b"]
    words = " ".join(f"w{k}" for k in range(40))
    texts = [words, words, f"{words} mail a@b.example", None, ""]
    docs = spark.createDataFrame([(k, text, *["x"] * len(names)) for k, text in enumerate(texts)], ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([("i", "other words")], "item_id string, text string")
    for made in (personal_data.masked(docs), decontamination.decontaminated(docs, benchmark)):
        assert made.columns == docs.columns and made.count() == 5
    near = jaccard_join.without_near_copies(docs)
    assert near.columns == docs.columns and near.count() == 3


def test_near_copies_are_rows_not_ids(spark):
    one, other, third = (" ".join(f"{start}{k}" for k in range(30)) for start in "abc")
    rows = [(1, one), (1, one), (2, other), (2, one), (None, third), (None, third), (3, None), (3, None), (4, " ")]
    kept = jaccard_join.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.text)[:2] for r in kept)) == [" ", "No", "No", "a0", "b0", "c0"]


def test_equal_items_share_a_window(spark):
    benchmark = spark.createDataFrame([(f"i{k}", "the very same question") for k in range(50)], "item_id string, text string")
    [row] = decontamination.benchmark_hits(spark.createDataFrame([(1, "the very same question")], "doc_id long, text string"), benchmark).collect()
    assert len(row.hits) == 1 and len(row["items"]) == 50
