import math

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import topk
from riskloom.llm.common import set_up

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k, every):
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in whole:
        if q % every == 0:
            ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    return sorted(found)


def search(spark, rows, k, every):
    set_up(spark)
    df = topk.quantised(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(r) for r in topk.top_k(df, F.col("vec_id") % every == 0, k).collect())


def test_equals_brute_force_with_ties_copies_and_broken_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "ANNULUS", 16)
    random = np.random.default_rng(3)
    rows = [(i, (random.standard_normal(6) * random.choice([0.1, 1, 3])).tolist(), 0) for i in range(400)]
    rows += [(i, [0.5] * 6, 0) for i in range(400, 500)]
    rows += [(500, None, 0), (520, [None] * 6, 0), (540, [float("nan")] * 6, 0), (560, [0.0] * 6, 0), (580, [float("inf")] * 6, 0)]
    assert search(spark, rows, 5, 20) == brute_force(rows, 5, 20)


def test_fewer_rows_than_asked_for_and_huge_components(spark):
    rows = [(0, [1e7, 1.0], 0), (1, [1e7, 2.0], 0), (20, [-3.0, 5.5], 0)]
    assert search(spark, rows, 20, 20) == brute_force(rows, 20, 20)
    assert search(spark, [], 20, 20) == []


def test_repeated_keys_are_one_query(spark):
    rows = [(i, [float(i % 7), 1.0], 0) for i in range(60)]
    # The key 20 twice with equal vectors: one query, and two neighbours of every other.
    found = search(spark, [*rows, rows[20]], 5, 20)
    assert [r[:2] for r in found] == [(q, n) for q in (0, 20, 40) for n in range(1, 6)]
    assert [r for r in found if r[0] == 20] == [r for r in brute_force(rows, 5, 20) if r[0] == 20]
