"""The similarity join against all pairs compared one by one. All texts are made up."""

import random

import pytest

from medialoom.llm import jaccard_join


def brute_force(rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {doc: shingles(text) for doc, text in rows}
    label, links = {doc: doc for doc in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links[a] += 1
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {doc: new if at == old else at for doc, at in label.items()}
    return {doc: (len(sets[doc]), label[doc], links[doc]) for doc in sets}


def texts():
    draw = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    common = draw.choices(words, k=40)
    rows = [None, "", " \t\n", "one two", "One  TWO", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(20, 150))
        rows.append(" ".join(base + common))
        for edits in (0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 300])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = texts()
    docs = spark.createDataFrame([(doc, text, doc) for doc, text in rows], "doc_id long, text string, n long")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == brute_force(rows)


def test_no_documents_and_no_ids(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert {tuple(r)[:3] for r in jaccard_join.similar_documents(docs).collect()} == {(None, 2, None), (4, 2, 4)}
