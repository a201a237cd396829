"""Collocations against plain Python. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from medialoom.llm import collocations


def brute_force(rows, max_words, least, reported):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if all(100 * b < 50 * a for b in inside):
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:reported], 1)]
    return sorted(found)


def texts():
    draw = random.Random(4)
    words = ["ñandú", "İ", "😀", "C++", "it's", "\x00", "\x85", *(f"W{k}" for k in range(25))]
    fixed = ["new york city", "New  York\tcity", "w1 w2 w3 w4", "W1 w2"]
    rows = [(None, None), ("en", ""), ("en", " .,\n"), ("de", "rare words only"), ("it", "a " * 3000)]
    for k in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(words) for _ in range(draw.randint(1, 60))]
        rows.append((draw.choice(["en", "en", "fr", None]), "".join(p + draw.choice([" ", " ", " ", "\t", ". ", ",", "\r\n", "!?"]) for p in parts)))
    return rows + rows[40:60]


@pytest.mark.parametrize("block, max_words, reported", [(1 << 20, 3, 2000), (300, 3, 40), (900, 4, 2000)])
def test_equals_plain_python(spark, monkeypatch, block, max_words, reported):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    documents = spark.createDataFrame([(*row, "x", 1) for row in texts()], "lang string, text string, phrase string, n long")
    got = collocations.collocations(documents.repartition(3), max_words, reported=reported).collect()
    assert sorted(tuple(row) for row in got) == brute_force(texts(), max_words, 10, reported)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
