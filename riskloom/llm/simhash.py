"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within two bits of each other are linked, none missed: a covering
family of bit masks guarantees that any two of them agree on all bits of at
least one mask.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored, with_text_columns
from riskloom.operators.components import connected_components

WORD = re.compile(rb"[^\x20\x09-\x0d]+")
HASH_SEED = 42
BITS = 64
#: Shingles whose bits are counted at once.
BLOCK = 100_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64 majority bits over the XXH64 hashes of the text's word shingles
    (ASCII letters lower-cased, repeats counted); no word gives zero."""
    import xxhash

    words = WORD.findall(text.encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(stops[:-1] + 1).tolist()]
    stops = stops.tolist()
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops[min(shingle, len(words)) - 1 :])),
        dtype="<u8",
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def covering_masks(distance: int) -> list[int]:
    """``2 ** (distance + 1) - 1`` masks such that two fingerprints that differ
    in at most ``distance`` bits agree on all bits of some mask.

    Bit ``i`` gets a non-zero binary vector of ``distance + 1`` places, and each
    non-zero vector ``v`` a mask of the bits whose vector has an odd product
    with it. At most ``distance`` vectors can't span the whole space, so some
    ``v`` is even with all of them: its mask leaves those bits out.
    """
    size = 2 ** (distance + 1) - 1
    vector = [i % size + 1 for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (vector[i] & v).bit_count() % 2) for v in range(1, size + 1)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``bits`` of ``prints`` wherever
    two differ in at most ``distance`` (0 to 2) bits.

    Fingerprints that share a masked value are candidates. They are checked
    without pairing them: two differ in at most two bits exactly if some value
    is within one bit of both, so each candidate names itself and its one-bit
    neighbours, and all that name one value are tied to the smallest of them.
    The work grows with the number of candidates, never with their pairs.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    if distance == 0:
        return prints.select(F.col("bits").alias("a"), F.col("bits").alias("b")).where("false")
    masks = F.array(*(F.lit(signed(m)) for m in covering_masks(distance)))
    keyed = prints.select("bits", F.posexplode(masks).alias("mask", "kept")).select(
        "bits", "mask", F.col("bits").bitwiseAND(F.col("kept")).alias("value")
    )
    shared = (
        keyed.groupBy("mask", "value").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high")
    )
    candidates = keyed.join(shared, ["mask", "value"], "left_semi").select("bits").distinct()
    flips = [F.col("bits").bitwiseXOR(F.lit(signed(1 << i))) for i in range(BITS)]
    if distance == 1:
        near = candidates.select(F.col("bits").alias("a"), F.explode(F.array(*flips)).alias("b")).where("a < b")
        return near.join(candidates.select(F.col("bits").alias("b")), "b", "left_semi").select("a", "b")
    named = candidates.select("bits", F.explode(F.array("bits", *flips)).alias("value"))
    # A value has no more than 65 fingerprints within one bit of it.
    tied = named.groupBy("value").agg(F.collect_set("bits").alias("near")).where(F.size("near") > 1)
    return tied.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b").distinct()


def near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 2, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, for every row of ``df``.

    Null and empty texts have the fingerprint zero and are linked like any
    other. Rows without a ``doc_id`` get the component of their fingerprint but
    never name one. Repeated rows stay; other columns are ignored; an empty
    table gives an empty table.
    """

    def load():
        return lambda texts: [pa.array([signed(fingerprint(x, shingle)) for x in texts], pa.int64())]

    prints = stored(with_text_columns(df, {"bits": "bigint"}, load, text, keep=["doc_id"]), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    tied = connected_components(fingerprint_links(distinct.select("bits"), distance))
    grouped = distinct.join(tied.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(named, "component").select("bits", "component_id")
    return prints.join(classes, "bits").select("doc_id", hexadecimal(F.col("bits")).alias("fingerprint"), "component_id")


def hexadecimal(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def drop_near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``df`` without the documents whose group has one of a smaller ``doc_id``.
    Rows without a ``doc_id`` stay, as do repeated rows of the one that stays."""
    repeated = near_duplicates(df, shingle, distance).where("doc_id > component_id").select("doc_id")
    return df.join(repeated, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in df.columns))
