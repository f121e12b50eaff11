"""A quality classifier learnt from labelled documents.

Statistics of a document's bytes, words and lines go through random Fourier
features, whose inner products approximate a Gaussian kernel. Ridge regression
on them needs only the normal equations, which partitions sum. Isotonic
regression on labelled documents kept apart turns scores into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored, summed_vectors, with_text_columns
from riskloom.llm.vectors import matrix

FEATURES = 256
#: Kernel width in standard deviations per statistic, and weight of the ridge.
WIDTH, RIDGE = 1.5, 1.0
SEED = 5
#: Steps of the score scale on which the calibration is fitted.
STEPS = 1000
KEEP_FROM = 0.7

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"|", b"#$%&*@^~<>{}[]\\/=+_")


def statistics(text: str) -> list[float]:
    """Length, shares of byte classes, repetition of symbols, words and lines."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    n = max(len(data), 1)
    counts = np.bincount(data, minlength=256)
    words, lines = text.split(), text.split("\n")
    symbol = (data[1:] < 0x80) & ~np.isin(data[1:], _PLAIN)
    n_words = max(len(words), 1)
    return [
        np.log1p(len(data)),
        *(counts[list(c)].sum() / n for c in _CLASSES),
        counts[0x80:].sum() / n,
        (symbol & (data[1:] == data[:-1])).sum() / n,
        sum(map(len, words)) / n_words,
        len(set(words)) / n_words,
        len(set(lines)) / len(lines),
        n_words / len(lines) / 100,
    ]


_PLAIN = np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \n\r\t", dtype=np.uint8)
N_STATISTICS = len(statistics(""))


def with_statistics(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    def load():
        return lambda texts: [pa.array([[float(v) for v in statistics(x)] for x in texts], pa.list_(pa.float64()))]

    return with_text_columns(df, {"statistics": "array<double>"}, load, text, keep)


class Model:
    """Maps statistics to random Fourier features, a ridge score and a probability."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        random = np.random.default_rng(SEED)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = random.standard_normal((len(mean), FEATURES)) / (WIDTH * np.sqrt(len(mean)))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps, self.levels = np.array([0.0]), np.array([1.0])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.levels)


def isotonic(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The rising values nearest to ``means`` by weighted squares: neighbours
    that fall are merged until none does."""
    blocks: list[list[float]] = []
    for weight, mean in zip(weights, means):
        blocks.append([weight, mean, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w, m, n = blocks.pop()
            total = blocks[-1][0] + w
            blocks[-1] = [total, (blocks[-1][0] * blocks[-1][1] + w * m) / total, blocks[-1][2] + n]
    return np.repeat([b[1] for b in blocks], [int(b[2]) for b in blocks])


def fit(labelled: DataFrame) -> Model:
    """A model from ``statistics``, ``quality`` (0 or 1) and ``apart`` (whether the
    row serves the calibration). Without a labelled row nothing can be
    rejected: every score is 1."""
    columns = [F.get("statistics", i) for i in range(N_STATISTICS)]
    row = labelled.agg(*(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    if row[0] is None:
        return Model(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    model = Model(np.array(row[:N_STATISTICS]), np.array(row[N_STATISTICS:]))
    size = FEATURES + 1

    def equations(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(matrix(batch.column("statistics")))
            total += x.T @ np.column_stack([x, batch.column("quality").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total.ravel()], pa.list_(pa.float64()))], names=["part", "sums"])

    sums = summed_vectors(
        labelled.where(~F.col("apart")).select("statistics", "quality").mapInArrow(equations, "part long, sums array<double>"),
        "part",
        "sums",
    )
    total = (sums[0] if sums else np.zeros(size * (size + 1))).reshape(size, size + 1)
    penalty = RIDGE * np.eye(size)
    penalty[-1, -1] = 1e-6
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def scored(batches):
        for batch in batches:
            step = np.rint(model.raw(matrix(batch.column("statistics"))) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("quality")], names=["step", "quality"])

    found = (
        labelled.where("apart").select("statistics", F.col("quality").cast("double")).mapInArrow(scored, "step long, quality double")
        .groupBy("step").agg(F.count("*").alias("n"), F.avg("quality").alias("mean")).orderBy("step").toPandas()
    )
    if len(found):
        model.steps = found["step"].to_numpy() / STEPS
        model.levels = isotonic(found["n"].to_numpy(dtype=float), found["mean"].to_numpy(dtype=float))
    else:
        model.steps = model.levels = np.array([0.0, 1.0])
    return model


def fold(key: str = "doc_id") -> Column:
    """A row's fold, 0 to 3, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4, F.lit(0))


def score_quality(df: DataFrame, labels: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``df`` (all when None), ``held_out``, ``score`` (0 to 1,
    higher is better) and ``predicted`` (1 from a score of 0.7 on).

    Learns from the ``labels`` (``doc_id``, ``quality``) of documents outside fold 2:
    folds 0 and 1 fit the scores, fold 3 calibrates them. Only texts are
    inputs. Null and empty texts are scored like any text; repeated rows stay;
    existing columns of these names are replaced; labels that are null or
    without a document teach nothing; an empty table gives an empty table.
    """
    new = ["held_out", "score", "predicted"]
    kept = [c for c in (df.columns if keep is None else keep) if c not in (*new, "statistics")]
    measured = stored(with_statistics(df, text, ["doc_id"]), "text-statistics")
    learning = (
        measured.where(fold() != 2)
        .join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double")), "doc_id")
        .withColumn("apart", fold() == 3)
    )
    model = fit(stored(learning, "labelled-statistics"))
    if kept != ["doc_id"]:
        measured = with_statistics(df, text, list(dict.fromkeys([*kept, "doc_id"])))
    return apply_model(measured, model, kept)


def apply_model(measured: DataFrame, model: Model, kept: list[str]) -> DataFrame:
    given = measured.select("*", (fold() == 2).alias("held_out"))
    names = [*kept, "held_out", "score", "predicted"]

    def run(batches):
        for batch in batches:
            score = np.clip(model.score(matrix(batch.column("statistics"))), 0, 1)
            predicted = (score >= KEEP_FROM).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-2]), pa.array(score), pa.array(predicted)], names=names)

    fields = [f"`{c}` {given.schema[c].dataType.simpleString()}" for c in names[:-2]]
    return given.mapInArrow(run, ", ".join([*fields, "score double", "predicted int"]))
