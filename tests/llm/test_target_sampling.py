"""Drawing documents like a target set, against plain Python. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from medialoom.llm import target_sampling


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def brute_force(rows, targets):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([text for _, text in rows], targets))
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    found = []
    for name, text in rows:
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{name}".encode()).hexdigest()[:8], 16)
        found.append([name, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    eligible = sorted((row for row in found if row[5] >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(tuple(row[:5]) for row in found)


def test_equals_plain_python(spark):
    draw = random.Random(11)
    words = ["Ähre", "x1", "İ", "😀", *(f"W{k}" for k in range(80))]
    rows = [(k, draw.choice(["", " ", "-"]) + draw.choice([" ", "...", "\x00\t"]).join(draw.choices(words, k=draw.randint(0, 70)))) for k in range(200)]
    rows += [(200, None), (201, ""), (202, "one"), (-5, "a b " * 40_000), (203, rows[3][1]), (204, rows[3][1])]
    targets = [" ".join(draw.choices(words[:20], k=50)) for _ in range(20)] + [None, ""]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, score int, place string")
    target = spark.createDataFrame([(text,) for text in targets], "text string")
    got = sorted(tuple(row) for row in target_sampling.draw_like_target(documents.repartition(5), target).collect())
    assert got == brute_force(rows, targets)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    assert target_sampling.draw_like_target(none, none).count() == 0
    same = spark.createDataFrame([(1, "word " * 30)] * 8 + [(None, "word " * 30)] * 4, schema)
    ranks = [row["rank"] for row in target_sampling.draw_like_target(same, none).collect()]
    assert sorted(rank for rank in ranks if rank) == [1, 2, 3] and len(ranks) == 12


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(2)
    gains = rng.integers(-9000, 9000, 10_000)
    buckets = rng.integers(0, 10_000, 50_000) ** 2 // 10_000
    assert target_sampling.Gains(gains.tolist()).total(buckets) == gains[buckets].sum()
