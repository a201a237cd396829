"""Vector search against all pairs scored one by one. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from medialoom.llm import vector_search


def brute_force(rows, k):
    whole = {}
    for name, vector in rows:
        if name is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            vector = [math.floor(64 * x) for x in vector]
            whole[name] = max(whole.get(name, vector), vector)
    found = []
    for query in whole:
        if query % 3 == 0:
            scores = [(sum(a * b for a, b in zip(whole[query], v)), name) for name, v in whole.items() if name != query]
            scores = sorted((-max(-(2**63), min(2**63 - 1, score)), name) for score, name in scores)
            found += [(query, rank, name, -score) for rank, (score, name) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, k):
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, weights string")
    return sorted(tuple(r) for r in vector_search.nearest_vectors(table, F.col("id") % 3 == 0, k).collect())


@pytest.mark.parametrize("block, components", [(256, 1 << 20), (4, 40)])
def test_equals_all_pairs(spark, monkeypatch, block, components):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_COMPONENTS", components)
    monkeypatch.setattr(vector_search, "TASK_VECTORS", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    rows = [(k, (centres[k % 5] + rng.normal(size=8) / 8).tolist()) for k in range(150)]
    rows += [(k, rows[0][1]) for k in range(200, 260)]
    rows += [(300, None), (301, [None] * 8), (303, [math.nan] * 8), (306, [math.inf] + [0.0] * 7), (None, [1.0] * 8)]
    rows += [(309, []), (312, [1.0, -2.0]), (0, rows[0][1]), (3, [9.0] * 8), (-3, [0.0] * 8)]
    assert search(spark, rows, 7) == brute_force(rows, 7)


def test_large_components_stay_exact(spark):
    rows = [(k, [3e7 * (k + 1), -1e7 * k, 0.5]) for k in range(9)] + [(10, [1e15, 1.0, 1.0]), (12, [-1e15, 1.0, 1.0])]
    assert search(spark, rows, 20) == brute_force(rows, 20)


def test_no_vectors_and_no_queries(spark):
    assert search(spark, [], 5) == []
    assert search(spark, [(1, [1.0]), (2, [1.0])], 5) == []
    assert search(spark, [(3, [1.0])], 5) == []
