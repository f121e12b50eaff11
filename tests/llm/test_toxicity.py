"""Word counts against a direct computation, and held-out results."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import toxicity
from riskloom.llm.common import set_up

SCHEMA = "doc_id long, text string, evidence int, score string"


def made_up_texts(n):
    """Texts and labels made up for the test: every third text says "frumious"."""
    pick, words = random.Random(1), [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "so", "ne", "pa")]
    rows = []
    for i in range(n):
        said = [pick.choice(words) for _ in range(pick.randrange(8, 60))]
        if i % 3 == 0:
            said[pick.randrange(len(said))] = "Frumious"
        rows.append((i, " ".join(said), 0, "x"))
    return rows, [(i, int(i % 3 == 0)) for i in range(n)]


def test_evidence_equals_a_direct_computation(spark):
    set_up(spark)
    texts = [("A b a b, c!", 1), ("a b b b a d", 0), ("a b b b a d", 0), ("a c a d a e a f", 0), ("b1c d e f a", 1), (None, 1)]
    df = spark.createDataFrame(texts, "text string, toxic int")
    places = {}
    for text, toxic in texts:
        words = toxicity.WORD.findall((text or "").lower())
        for before, word in zip(["", *words], words):
            places.setdefault(word, (set(), set()))[toxic].add(before)
    counts = {w: [len(x) for x in both] for w, both in places.items()}
    found = {(r["plain"], r["toxic"]) for r in toxicity.word_places(df).collect()}
    assert found == {tuple(x) for x in counts.values()}

    evidence, other = toxicity.word_evidence(toxicity.word_places(df))
    total = [sum(c[k] for c in counts.values()) for k in (0, 1)]
    held = {w: [min(n, toxicity.DISCOUNT) for n in c] for w, c in counts.items()}
    back = [sum(x[k] for x in held.values()) for k in (0, 1)]

    def chance(word, k):
        return (counts[word][k] - held[word][k]) / total[k] + back[k] / total[k] * sum(held[word]) / sum(back)

    values = {w: math.log(chance(w, 1) / chance(w, 0)) for w in counts}
    rare = [w for w in counts if max(counts[w]) <= toxicity.DISCOUNT]
    assert all(values[w] == pytest.approx(other) for w in rare)
    assert sorted(r["value"] for r in evidence.collect()) == pytest.approx(sorted(values[w] for w in counts if w not in rare))


def test_learns_a_rare_word_and_ignores_the_way_the_model_travels(spark, monkeypatch):
    set_up(spark)
    rows, labels = made_up_texts(600)
    odd = [(1000, None, 0, "x"), (1001, "", 0, "x"), (1002, "12 !", 0, "x"), (1002, "12 !", 0, "x"), (None, "frumious", 0, "x")]
    df, known = spark.createDataFrame(rows + odd, SCHEMA), spark.createDataFrame([*labels, (1001, None), (5000, 1)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(df, known)
    assert scored.columns == ["doc_id", "text", "held_out", "score", "predicted"]
    shipped = sorted((tuple(r) for r in scored.collect()), key=repr)
    assert len(shipped) == len(rows) + len(odd)
    held = [r for r in shipped if r[2] and r[0] is not None and r[0] < 600]
    assert len(held) > 80 and all(r[4] == (r[0] % 3 == 0) for r in held)
    assert all(r[4] == 0 for r in shipped if (r[0] or 0) >= 1000)
    for bound in ("SHIPPED_WORDS", "SHIPPED_LABELS"):
        monkeypatch.setattr(toxicity, bound, 0)
    joined = sorted((tuple(r) for r in toxicity.score_toxicity(df, known).collect()), key=repr)
    assert [r[:3] + r[4:] for r in joined] == [r[:3] + r[4:] for r in shipped]
    assert [r[3] for r in joined] == pytest.approx([r[3] for r in shipped], abs=1e-4)


def test_nothing_to_learn_from(spark):
    set_up(spark)
    df, none = spark.createDataFrame([(1, "a b", 0, "x")], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r["score"], r["predicted"]) for r in toxicity.score_toxicity(df, none).collect()] == [(0.0, 0)]
    assert toxicity.score_toxicity(df.limit(0), none).count() == 0


def test_held_out_documents(spark):
    set_up(spark)
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{x}.parquet")) for x in ("documents", "labels"))
    held = toxicity.score_toxicity(docs, labels, keep=["doc_id"]).where("held_out").join(labels, "doc_id")
    right = {r["toxic"]: r["right"] for r in held.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert right[0] >= 0.98 and right[1] >= 0.8
