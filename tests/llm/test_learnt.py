"""Held-out accuracy of what is learnt from labelled documents."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import language, quality
from riskloom.llm.common import set_up

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = [(1, None, "en", "x"), (2, "", None, "x"), (3, "12 34 !", "en", "x"), (3, "12 34 !", "en", "x"), (None, "the words", None, "x")]


def tables(spark):
    set_up(spark)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))


def test_quality(spark):
    docs, labels = tables(spark)
    scored = quality.score_quality(docs, labels)
    assert scored.columns == [*docs.columns, "held_out", "score", "predicted"]
    rows = scored.join(labels, "doc_id").select("doc_id", "held_out", "score", "predicted", "quality").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held = [r for r in rows if r["held_out"]]
    for label, least in ((1, 0.99), (0, 0.93)):
        part = [r for r in held if r["quality"] == label]
        assert sum(r["predicted"] == label for r in part) >= least * len(part)


def test_language(spark):
    docs, _ = tables(spark)
    rows = language.identify_language(docs, keep=["doc_id", "lang"]).where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.99 * len(rows)


@pytest.mark.parametrize("left_out", ["de", "es", "fr"])
def test_unlearnt_language_goes(spark, left_out):
    docs, _ = tables(spark)
    unlabelled = (F.col("lang") == left_out) | (F.col("doc_id") % 5 == 0)
    given = docs.withColumn("source", F.col("lang")).withColumn("lang", F.when(~unlabelled, F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, given, "")
    assert kept.columns == docs.columns

    def counts(df):
        long = df.where("lang is null and length(text) >= 32")
        return {r["foreign"]: r["count"] for r in long.groupBy((F.col("source") == left_out).alias("foreign")).count().collect()}

    before, after = counts(given), counts(kept)
    assert after.get(True, 0) <= 0.02 * before[True]
    assert after[False] >= 0.98 * before[False]


def test_short_and_labelled_texts_stay(spark):
    docs, _ = tables(spark)
    few = docs.limit(500).select("doc_id", "text", "lang")
    rows = [(-1, "zyzzyva", None), (-2, "12 34 !", "en"), (-3, "Собака быстро бежит по улице и лает", None), (-4, "Qwghlm " * 9, "en")]
    kept = corpus_pipeline.keep_known_languages(spark, few.union(spark.createDataFrame(rows, few.schema)), "")
    assert {r["doc_id"] for r in kept.where("doc_id < 0").collect()} == {-1, -4}


def test_odd_rows_and_nothing_to_learn_from(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality.score_quality(df, none).collect()] == [1.0] * len(ODD)
    one = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert quality.score_quality(df, one).count() == len(ODD)
    assert {r["lang_pred"] for r in language.identify_language(df).collect()} == {"und"}
    assert quality.score_quality(df.limit(0), none).count() == language.identify_language(df.limit(0)).count() == 0


def test_isotonic_levels_rise():
    assert quality.isotonic([1, 1, 2, 1], [0.0, 0.9, 0.3, 1.0]).tolist() == [0.0, 0.5, 0.5, 1.0]
