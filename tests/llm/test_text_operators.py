"""The text operators on small made-up texts: credentials, addresses and insults here are invented."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from medialoom.llm import (
    compression_quality, decontamination, licenses, packing, personal_data, quality_rules, secrets, toxicity,
)

LONG = " ".join(f"word{k % 997}" for k in range(60_000))
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "same text here"), (5, "same text here"), (None, "no id at all"), (7, LONG), (8, "ñandú 😀 İ")]


@pytest.fixture(scope="module")
def odd(spark):
    columns = "doc_id long, text string, n_words string, score string, label string, spans string, found string, word string, unit string"
    return spark.createDataFrame([(doc, text, *["x"] * 7) for doc, text in ODD], columns).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1), (5, 0), (7, None), (99, 1), (None, 1)], "doc_id long, label int")


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [("a", " ".join(f"q{k}" for k in range(20))), ("b", "Tiny item"), ("c", None), ("d", "..."), (None, "x y z")]
    return spark.createDataFrame(items, "item_id string, text string")


def operators(labels, benchmark):
    return {
        "toxicity": lambda docs: toxicity.toxicity_scores(docs, labels),
        "quality": lambda docs: compression_quality.quality_scores(docs, labels),
        "rules": quality_rules.quality_verdicts,
        "secrets": secrets.secrets,
        "personal": personal_data.personal_data,
        "contamination": lambda docs: decontamination.contamination(docs, benchmark),
    }


@pytest.mark.parametrize("name", ["toxicity", "quality", "rules", "secrets", "personal", "contamination"])
def test_odd_rows_keep_one_row_each(odd, labels, benchmark, name):
    operator = operators(labels, benchmark)[name]
    ids = [row.doc_id for row in operator(odd).collect()]
    assert sorted(ids, key=str) == sorted((doc for doc, _ in ODD), key=str)
    assert operator(odd.limit(0)).count() == 0


def test_classifiers_learn_from_words_and_style(spark):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for doc in range(600):
        text = list(rng.choice(words, 60))
        if doc % 3 == 0:
            text[rng.integers(60)] = "blarghead"
        rows.append((doc, " ".join(text) if doc % 2 else " | ".join(text).upper(), int(doc % 3 == 0), doc % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, good int")
    for scores, label in ((toxicity.toxicity_scores, "rude"), (compression_quality.quality_scores, "good")):
        known = docs.filter("doc_id < 400").selectExpr("doc_id", f"{label} as label")
        found = scores(docs.select("doc_id", "text"), known).join(docs, "doc_id").filter("doc_id >= 400").collect()
        assert sum((row.score >= 0.5) == row[label] for row in found) >= 0.95 * len(found)


def test_packing_keeps_every_token_and_needs_few_sequences(spark, odd):
    tokenizer = packing.Tokenizer.from_file()
    packed = packing.pack_documents(odd, tokenizer, pieces=20).collect()
    assert sum(row.length for row in packed) == sum(len(tokenizer(text)) + 1 for _, text in ODD)
    ids = [*tokenizer(LONG), packing.END_TOKEN]
    for row in packed:
        if row.doc_id == 7:
            piece = np.array(ids[row.start : row.start + row.length], "<u4")
            assert len(piece) == row.length and zlib.crc32(piece.tobytes()) == row.ids_crc32
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 1024
    # Each of the 7 partitions may leave one sequence partly filled.
    assert len(ends) <= packing.least_sequences(np.array([row.length for row in packed])) + 7
    assert packing.pack_documents(odd.limit(0), tokenizer).count() == 0
    one = spark.createDataFrame([(1, LONG), (2, "short")], "doc_id long, text string")
    sequences = packing.packed_ids(one, packing.pack_documents(one, tokenizer), tokenizer).collect()
    assert sorted(sum((row.ids for row in sequences), [])) == sorted([*ids, *tokenizer("short"), packing.END_TOKEN])


def test_bound_never_exceeds_what_packing_needs():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        sequence, offset, room = packing.best_fit(lengths, 100)
        assert -(-lengths.sum() // 100) <= packing.least_sequences(lengths, 100) <= len(room)
        assert all(room[s] == 100 - lengths[sequence == s].sum() >= 0 for s in range(len(room)))


def test_benchmark_passages_are_found_and_cut(spark, benchmark, monkeypatch):
    passage = " ".join(f"Q{k}," for k in range(13))
    filler = " ".join(f"f{k}" for k in range(400))
    docs = spark.createDataFrame([(1, passage), (2, f"{filler} {passage} end"), (3, filler), (4, "a tiny-ITEM b")], "doc_id long, text string")
    for block in (decontamination.BLOCK_WINDOWS, 3):
        found = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark, block=block).collect()}
        assert [len(decontamination.n_hit_words(found[k].hits)) for k in (1, 2, 3, 4)] == [13, 13, 0, 2]
        assert [found[k]["items"] for k in (1, 2, 3, 4)] == [["a"], ["a"], [], ["b"]]
    assert {r.doc_id: r.contaminated for r in decontamination.contamination(docs, benchmark).collect()} == {1: True, 2: False, 3: False, 4: True}
    kept = {r.doc_id: r.text for r in decontamination.decontaminated(docs, benchmark).collect()}
    assert kept.keys() == {2, 3} and "Q5" not in kept[2] and kept[3] == filler and kept[2].startswith(filler)


def test_secrets_and_formats(spark):
    digests = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(60)]
    rows = [(k, f'x token = "{d}" y') for k, d in enumerate(digests[:50])]
    rows += [(100, f"plain {digests[55][:20]}Z0 and 4111111111111111"), (101, "😀 Password:short PASSWD='longenough'"), (102, "AKIA" + "B7" * 8)]
    found = {r.doc_id: r for r in secrets.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].spans.startswith("assign:2:51,hex:11:51") and found[100].n_hex == found[100].n_assign == 0
    assert found[101].spans == "assign:17:35" and found[102].n_access == 1
    assert found[101].base_sha256 == hashlib.sha256(b"assign:17:35").hexdigest()


def test_personal_data_and_disclosing_words(spark):
    rows = [(k, f"note{k} from Zorblax at me@corp.example.org about item{k}") for k in range(8)]
    rows += [(k, f"plain note{k} about item{k} from somebody") for k in range(10, 60)]
    rows += [(90, "call +1 (555) 010-9999 or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert (found[90].n_email, found[90].n_ip, found[90].n_card, found[90].n_phone) == (0, 1, 1, 1)
    assert "term:11:18" in found[0].spans and "term" not in found[10].spans and found[0].n_email == 1
    kept = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert kept[0] == "note0 from [term] at [email] about item0" and kept[10] == rows[8][1]


def test_disclosing_words_far_from_the_value(spark):
    # The name and the address are made up.
    far = " ".join(["plain"] * 40)
    rows = [(k, f"Zorblax {far} note{k} at me@corp.example.org now{k} {far} zorblax") for k in range(8)]
    rows += [(k, f"Zorblax {far} note0 at me@corp.example.org now0 {far} zorblax") for k in range(100, 400)]
    rows += [(k, f"{far} note{k} now{k}") for k in range(500, 560)] + [(600, "Zorblax alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert len(kept) == len(rows) and kept[600] == "Zorblax alone"
    assert all(kept[k].split()[0] == kept[k].split()[-1] == "[term]" and kept[k].count("[term]") == 2 for k in (*range(8), *range(100, 400)))


def test_email_search_equals_plain_search():
    text = "a@b a@b.c,x@@y.z \nfoo@bar.com@baz.org @ q.w+e@r-t.y. u@i.o\nv@n.m a@b.c_d@e.f.%g@h.i @j.k"
    assert [m[0] for m in personal_data.emails(text)] == [m[0] for m in personal_data.EMAIL.finditer(text)]


def test_license_notices_with_gaps(spark):
    text = "x " * 50 + "Licensed under the new\nApache License, Version 2.0. More. All rights reserved."
    found = {r.license: text[r.start : r.end] for r in licenses.license_notices(spark.createDataFrame([(1, text), (2, None), (3, "license to kill")], "doc_id long, text string")).collect()}
    assert found == {"Apache-2.0": "Licensed under the new\nApache License, Version 2.0", "reserved": "All rights reserved"}


def test_license_notices_close_together_or_without_their_rarest_words():
    known = licenses.Notices(licenses.NOTICES, licenses.COVERAGE)
    # The holders are made up.
    text = "Copyright 2015 A. All rights reserved.\nCopyright 2016 B. All rights reserved. And more text follows."
    assert [text[start:end] for _, start, end, _ in known.find(text)] == ["All rights reserved"] * 2
    for name, words, rare in known.notices:
        missing = [word for word in words if word not in rare[:-1]]
        found = [n for n, *_ in known.find(" ".join(["x", *missing, "y"] * 2)) if n == name]
        assert len(found) == (2 if len(missing) >= licenses.COVERAGE * len(words) else 0), name


def test_rule_counts_match_plain_python(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet"
    docs = spark.read.parquet(folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in quality_rules.measured(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = {}
        for k in range(len(words) - 7):
            runs.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {place for at in runs.values() if len(at) > 1 for k in at for place in range(k, k + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
