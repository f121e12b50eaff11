"""Toxicity by class-conditional Kneser-Ney models of words.

One model is learnt from toxic texts, one from ordinary texts. Both count in how
many different places a word stands, that is after how many different words, so
copies of a text add nothing. A fixed discount is taken from every count, and
its mass returns by counts that both models share: rare words get the same
share of it in both and speak neither for nor against a text. A text is as toxic
as its most toxic passage, by the difference of the two log-likelihoods per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored, text_slices, texts_of, with_text_columns

WORD = re.compile(r"[^\W\d_]+")
DISCOUNT = 2.0
#: Words of a passage.
PASSAGE = 4
#: The model goes to all tasks up to this many words (12 bytes each); a larger one is joined.
SHIPPED_WORDS = 4_000_000
#: Labels go to all tasks up to this many rows, so that no text has to move to its label.
SHIPPED_LABELS = 5_000_000
#: Word hashes that a task remembers at once.
REMEMBERED = 500_000
TOXIC_FROM = 0.5
#: How fast the score rises with the evidence per word.
STEEPNESS = 5.0


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode())
        return found

    def of(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def fold(key: str = "doc_id") -> Column:
    """A row's fold, 0 to 4, by the CRC-32 of its key as text; 1 without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5, F.lit(1))


def word_places(labelled: DataFrame) -> DataFrame:
    """``word`` (hash) and after how many different words it stands in ``toxic`` and
    in ``plain`` texts, from ``text`` and ``toxic`` (0 or 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        start = np.zeros(1, dtype=np.uint64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, places = [], []
                for text, toxic in zip(texts_of(part, "text"), part.column("toxic").to_pylist()):
                    found = np.concatenate([start, hashes.of(text)])
                    words.append(found[1:])
                    # The word before, in 31 bits, and the kind of text in the last one.
                    places.append(found[:-1] >> np.uint64(32) & np.uint64(0xFFFFFFFE) | np.uint64(toxic))
                word, place = np.concatenate(words), np.concatenate(places)
                _, first = np.unique(word * np.uint64(0x9E3779B97F4A7C15) + place, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[first].view(np.int64)), pa.array(place[first].astype(np.uint32).view(np.int32))], names=["word", "place"]
                )

    toxic = F.col("place").bitwiseAND(1)
    places = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "word long, place int")
    return places.distinct().groupBy("word").agg(F.count_if(toxic == 1).alias("toxic"), F.count_if(toxic == 0).alias("plain"))


def word_evidence(places: DataFrame) -> tuple[DataFrame, float] | None:
    """``word`` and ``value``, the log of how much likelier the word is in toxic
    texts, and the value of all other words. A word that stands in no more places
    than the discount in either kind has that value too and is left out. None
    when one kind has no word."""
    kinds = ("toxic", "plain")
    held = {x: F.least(F.col(x).cast("double"), F.lit(DISCOUNT)) for x in kinds}
    known = F.when((F.col("toxic") > DISCOUNT) | (F.col("plain") > DISCOUNT), F.col("word"))
    # All rare words become one row, whose word is null.
    counts = stored(
        places.select(known.alias("word"), *kinds, *(held[x].alias(f"{x}_held") for x in kinds))
        .groupBy("word")
        .agg(*(F.sum(x).alias(x) for x in (*kinds, "toxic_held", "plain_held"))),
        "word-places",
    )
    total = counts.agg(*(F.sum(x).alias(x) for x in counts.columns[1:])).first()
    if not total["toxic"] or not total["plain"]:
        return None
    back = {x: total[f"{x}_held"] / total[x] for x in kinds}
    shared = (F.col("toxic_held") + F.col("plain_held")) / (total["toxic_held"] + total["plain_held"])
    toxic, plain = ((F.col(x) - F.col(f"{x}_held")) / total[x] + back[x] * shared for x in kinds)
    value = F.ln(toxic / plain).alias("value")
    return counts.where("word is not null").select("word", value), float(np.log(back["toxic"] / back["plain"]))


def highest_passage(values: np.ndarray) -> float:
    """The highest mean over ``PASSAGE`` neighbouring values; 0 without a value."""
    if not len(values):
        return 0.0
    size = min(PASSAGE, len(values))
    return float(np.convolve(values, np.ones(size), "valid").max() / size)


def with_evidence(df: DataFrame, evidence: DataFrame, other: float, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``df`` and ``evidence``, that of the most toxic passage."""
    if evidence.count() > SHIPPED_WORDS:
        return joined_evidence(df, evidence, other, keep, text)
    model = evidence.toPandas().sort_values("word")
    known, values = model["word"].to_numpy(dtype=np.int64), model["value"].to_numpy(dtype=np.float32)

    def load():
        hashes = WordHashes()

        def one(words: str) -> float:
            hashed = hashes.of(words).view(np.int64)
            if not len(known):
                return highest_passage(np.full(len(hashed), other))
            at = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
            return highest_passage(np.where(known[at] == hashed, values[at], other))

        return lambda texts: [pa.array([one(x) for x in texts], pa.float64())]

    return with_text_columns(df, {"evidence": "double"}, load, text, keep)


def joined_evidence(df: DataFrame, evidence: DataFrame, other: float, keep: list[str], text: str) -> DataFrame:
    """``with_evidence`` for a model of any size: words meet it in a join."""

    def load():
        hashes = WordHashes()
        return lambda texts: [pa.array([hashes.of(x).view(np.int64) for x in texts], pa.list_(pa.int64()))]

    hashed = with_text_columns(df, {"_words": "array<long>"}, load, text, keep)
    rows = stored(hashed.withColumn("_row", F.monotonically_increasing_id()), "text-words")
    words = rows.select("_row", F.posexplode("_words").alias("at", "word")).join(evidence, "word", "left")
    passage = Window.partitionBy("_row").orderBy("at").rowsBetween(1 - PASSAGE, 0)
    means = words.select(
        "_row", "at", F.avg(F.coalesce("value", F.lit(other))).over(passage).alias("mean"), F.count("*").over(passage).alias("n")
    )
    # Only whole passages count, or the longest one of a text that has none.
    best = means.groupBy("_row").agg(F.max(F.struct("n", "mean"))["mean"].alias("evidence"))
    return rows.join(best, "_row", "left").select(*keep, F.coalesce("evidence", F.lit(0.0)).alias("evidence"))


def least_toxic(found: pd.DataFrame) -> float:
    """The evidence from which on a text counts as toxic: the middle of the first range
    of cuts with the fewest errors, from rows of ``evidence``, ``toxic`` and ``n``."""
    by = found.assign(lost=np.where(found["toxic"] == 1, found["n"], -found["n"])).groupby("evidence")["lost"].sum().sort_index()
    # Errors, but for a constant, when the texts up to here pass as ordinary.
    errors = np.concatenate([[0], by.cumsum().to_numpy()])
    cuts = by.index.to_numpy(dtype=float)
    edges = np.concatenate([[cuts[0] - 1], cuts, [cuts[-1] + 1]])
    best = int(errors.argmin())
    return float((edges[best] + edges[best + 1]) / 2)


def score_toxicity(df: DataFrame, labels: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``df`` (all when None), ``held_out``, ``score`` (0 to 1, higher
    is more toxic) and ``predicted`` (1 from a score of 0.5 on).

    Learns from the ``labels`` (``doc_id``, ``toxic``) of documents outside fold 0:
    folds 1 to 3 fill the two models, fold 4 turns evidence into scores. Only texts are
    inputs. Null texts are empty, and empty texts carry no evidence; repeated rows
    stay; existing columns of these names are replaced; labels that are null or without a
    document teach nothing. While one kind of text has no example, nothing can be
    told apart and every score is 0. An empty table gives an empty table.
    """
    new = ["held_out", "score", "predicted", "evidence"]
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    learnable = labels.where("toxic in (0, 1)").select("doc_id", "toxic").where(fold() != 0)
    if learnable.count() <= SHIPPED_LABELS:
        learnable = F.broadcast(learnable)
    known = df.where(fold().isin(1, 2, 3)).select("doc_id", F.col(text).alias("text")).join(learnable, "doc_id")
    learnt = word_evidence(word_places(known))
    given = df.select(*(F.col(f"`{c}`") for c in kept), *(F.col(f"`{x}`").alias(y) for x, y in ((text, "_text"), ("doc_id", "_key"))))
    chance = F.lit(0.0)
    if learnt:
        given = stored(with_evidence(given, *learnt, [*kept, "_key"], "_text"), "toxic-evidence")
        tried = given.where(fold("_key") == 4).join(learnable.withColumnRenamed("doc_id", "_key"), "_key")
        found = tried.groupBy(F.round("evidence", 3).alias("evidence"), "toxic").agg(F.count("*").alias("n")).toPandas()
        if found["toxic"].nunique() == 2:
            chance = 1 / (1 + F.exp(STEEPNESS * (least_toxic(found) - F.col("evidence"))))
    scored = given.select(*(F.col(f"`{c}`") for c in kept), (fold("_key") == 0).alias("held_out"), chance.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
