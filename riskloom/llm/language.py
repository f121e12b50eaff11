"""Language identification by hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. The vectors of three
letters in a row, each shifted by its place, multiply to the vector of that
trigram; a text is the sum of its trigrams, a language the sum of its texts.
A text's language is the one whose profile has the highest cosine with it.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored, summed_vectors, text_slices, texts_of, with_text_columns
from riskloom.llm.quality import fold

DIMENSIONS = 1024
SEED = 17
#: Distinct trigrams whose vectors are held at once.
BLOCK = 4096
NO_LANGUAGE = "und"
#: Texts of fewer than 2 to this power characters are too short to tell languages apart.
SHORTEST = 5
#: A text in a language scores at least this share of what is usual for its length.
LEAST_SHARE = 0.45


class Letters:
    """Random vectors of letters, the same on every machine; 0 stands for what
    lies between words."""

    def __init__(self):
        self.place = np.full(0x110000, -1, dtype=np.int32)
        self.vectors = [self.vector(0)]
        self.table: list[np.ndarray] = []

    @staticmethod
    def vector(letter: int) -> np.ndarray:
        return np.random.default_rng([SEED, letter]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1

    def numbers(self, text: str) -> np.ndarray:
        """The text's letters as places in the table, runs of others as one 0."""
        code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype="<u4")
        found = self.place[code]
        if (found < 0).any():
            for letter in np.unique(code[found < 0]).tolist():
                self.place[letter] = 0
                if unicodedata.category(chr(letter))[0] == "L":
                    self.place[letter] = len(self.vectors)
                    self.vectors.append(self.vector(letter))
            self.table = []
            found = self.place[code]
        return found[np.append(True, (found[1:] > 0) | (found[:-1] > 0))]

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct trigrams, packed into one number each, and their counts."""
        x = self.numbers(text).astype(np.int64)
        return np.unique(x[:-2] << 42 | x[1:-1] << 21 | x[2:], return_counts=True) if len(x) > 2 else (x[:0], x[:0])

    def bundle(self, weights: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """One vector per weighted set of trigrams."""
        if not self.table:
            letters = np.array(self.vectors)
            self.table = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        total = np.zeros((len(weights), DIMENSIONS), dtype=np.float32)
        distinct = np.unique(np.concatenate([x for x, _ in weights])) if weights else np.empty(0, np.int64)
        for i in range(0, len(distinct), BLOCK):
            block = distinct[i : i + BLOCK]
            first, second, third = self.table
            vectors = first[block >> 42] * second[block >> 21 & 0x1FFFFF] * third[block & 0x1FFFFF]
            counts = np.zeros((len(weights), len(block)), dtype=np.float32)
            for row, (x, n) in enumerate(weights):
                a, b = np.searchsorted(x, [block[0], block[-1] + 1])
                counts[row, np.searchsorted(block, x[a:b])] = n[a:b]
            total += counts @ vectors.astype(np.float32)
        return total


def language_profiles(df: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order and their profiles, from all rows with a language.
    Each text weighs the same, whatever its length."""

    def run(batches):
        letters, sums = Letters(), {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                for name, words in zip(part.column("lang").to_pylist(), texts_of(part, "text")):
                    grams, counts = letters.trigrams(words)
                    if len(grams):
                        held = sums.setdefault(name, {})
                        share = (counts / np.sqrt((counts.astype(float) ** 2).sum())).tolist()
                        for gram, n in zip(grams.tolist(), share):
                            held[gram] = held.get(gram, 0.0) + n
                if sum(map(len, sums.values())) > 200_000:
                    yield profile_rows(letters, sums)
                    sums = {}
        if sums:
            yield profile_rows(letters, sums)

    known = df.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    profiles = summed_vectors(known.mapInArrow(run, "lang string, profile array<double>"), "lang", "profile")
    names = sorted(profiles)
    return names, np.array([profiles[x] / max(np.linalg.norm(profiles[x]), 1e-12) for x in names])


def profile_rows(letters: Letters, sums: dict[str, dict[int, float]]) -> pa.RecordBatch:
    ordered = [np.array(sorted(held.items())) for held in sums.values()]
    made = letters.bundle([(x[:, 0].astype(np.int64), x[:, 1]) for x in ordered]).astype(float)
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(made), pa.list_(pa.float64()))], names=["lang", "profile"])


def identify_language(df: DataFrame, keep: list[str] | None = None, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``keep`` columns of ``df`` (all when None), ``held_out``, ``lang_pred`` and
    ``score``, the cosine with that language's profile (0 to 1).

    Learns from texts with a known language outside fold 2. Texts that are null
    or have no letter, and all texts when no language was learnt, are ``und``
    with a score of 0. Ties go to the first language in alphabetical order.
    Repeated rows stay; existing columns of these names are replaced.
    """
    names, profiles = language_profiles(df.where(fold() != 2), text, lang)

    def load():
        letters = Letters()

        def compute(texts: list[str]) -> list[pa.Array]:
            found, scores = [], []
            for i in range(0, len(texts), 64):
                grams = [letters.trigrams(x) for x in texts[i : i + 64]]
                vectors = letters.bundle(grams)
                cosines = vectors @ profiles.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12) if names else np.zeros((len(grams), 1))
                best = cosines.argmax(1)
                for (x, _), row, at in zip(grams, cosines, best):
                    known = len(x) > 0 and bool(names)
                    found.append(names[at] if known else NO_LANGUAGE)
                    scores.append(float(np.clip(row[at], 0, 1)) if known else 0.0)
            return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

        return compute

    new = {"lang_pred": "string", "score": "double"}
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("held_out", *new)]
    given = df.withColumn("held_out", fold() == 2)
    return with_text_columns(given, new, load, text, [*kept, "held_out"])


def least_scores(scored: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """Per language the score that a text of it reaches, by the power of two in
    the text's length: a share of the median over held-out texts known to be in
    it. A length without such texts takes the next shorter one's."""
    size = F.floor(F.log2(F.length(text))).cast("int").alias("size")
    right = scored.where(F.col("held_out") & (F.col("lang_pred") == F.col(lang)))
    reached = right.groupBy("lang_pred", size).agg(F.percentile_approx("score", 0.5).alias("score"))
    least: dict[str, list[float]] = {}
    for name, at, median in sorted(reached.where(F.col("size") >= SHORTEST).collect()):
        values = least.setdefault(name, [0.0] * 32)
        values[at:] = [LEAST_SHARE * median] * (32 - at)
    return least


def keep_learnt_languages(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``df`` whose text is in one of the languages that ``lang`` names.

    Texts without a letter go. Texts with a known language stay, as do those too
    short to tell; all others must reach ``least_scores`` of their nearest one."""
    scored = stored(identify_language(df, text=text, lang=lang), "languages")
    least = least_scores(scored, text, lang)
    needed = F.lit(0.0)
    if least:
        by_language = F.create_map(*(x for name, values in least.items() for x in (F.lit(name), F.lit(values))))
        needed = F.coalesce(by_language[F.col("lang_pred")][F.floor(F.log2(F.length(text))).cast("int")], needed)
    known = F.col(lang).isNotNull() | (F.col("score") >= needed)
    return scored.where((F.col("lang_pred") != NO_LANGUAGE) & known).select(*df.columns)
