"""Packing documents into training sequences of equal cost.

Attention over a document costs a linear and a quadratic part. Within each
window of sequences the longest documents are placed first, each into the
cheapest sequence that still has room for it, so sequences end up full and
about equally expensive.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import text_slices, texts_of

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: ``tiktoken`` gives up on far longer runs of white space than this.
LONG_SPACE = re.compile(r"\s{100000}")
#: Sequences that are filled together.
WINDOW = 256
#: Cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1 / 1024


class ByteEncoder:
    """Ids of a byte-level BPE ``tokenizers`` file. Plain texts go through the
    faster ``tiktoken`` with the same vocabulary, texts that hold one of the
    file's special strings or very long white space through ``tokenizers``."""

    def __init__(self, content: str):
        import tiktoken
        import tokenizers

        self.whole = tokenizers.Tokenizer.from_str(content)
        vocabulary = json.loads(content)
        self.special = [x["content"] for x in vocabulary.get("added_tokens", [])]
        # Visible characters stand for their own byte, the others for 256 on, in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {
            bytes(byte[c] for c in piece): i for piece, i in vocabulary["model"]["vocab"].items() if piece not in self.special
        }
        self.fast = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(x in text for x in self.special) or LONG_SPACE.search(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode_ordinary(text), dtype="<u4")


def room(total: int, length: int) -> np.ndarray:
    """Capacities that add up to ``total``: full sequences, then the rest in
    powers of two, which need no padding."""
    rest = total % length
    return np.array([length] * (total // length) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1])


def balance(lengths: list[int], capacities: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Deals lengths, longest first, to the cheapest sequence with room for all
    of it; where none has, to the cheapest with any room, the rest going on.
    Returns (item, start in item, length, sequence, offset)."""
    left, cost, placed = capacities.copy(), np.zeros(len(capacities)), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start = 0
        while start < lengths[item]:
            rest = lengths[item] - start
            fits = left >= min(rest, left.max())
            at = int(np.where(fits, cost, np.inf).argmin())
            size = int(min(rest, left[at]))
            placed.append((item, start, size, at, int(capacities[at] - left[at])))
            left[at] -= size
            cost[at] += LINEAR * size + QUADRATIC * size * size
            start += size
    return placed


def pack_documents(
    df: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: its key, ``start`` (tokens of the
    document before the piece), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A document is its ids and ``end_id``; null and empty texts are the end id
    alone. No sequence holds more than ``length`` tokens; each is full, or a
    power of two long at a partition's end. Documents are cut where a sequence
    fills up. Each partition packs its own documents, a window at a time, so
    memory does not grow with the table. Repeated rows are packed again; other
    columns are ignored; an empty table gives an empty table.
    """
    content = Path(tokenizer_file).read_text()
    names = [key, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    key_type = df.schema[key].dataType.simpleString()
    whole = WINDOW * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(content)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[object, int, np.ndarray, int]] = []  # key, start, ids, tokens of the document
        held, key_kind = 0, None

        def packed(total: int) -> pa.RecordBatch:
            """Packs the first ``total`` waiting tokens and keeps the rest."""
            nonlocal waiting, held, sequence
            items, rest, have = [], [], 0
            for name, start, ids, tokens in waiting:
                take = min(len(ids), total - have)
                for i in range(0, take, length):
                    items.append((name, start + i, ids[i : min(i + length, take)], tokens))
                if take < len(ids):
                    rest.append((name, start + take, ids[take:], tokens))
                have += take
            capacities = room(total, length)
            rows = [
                (items[i][0], items[i][1] + start, size, items[i][2][start : start + size].tobytes(), items[i][3], sequence + at, offset)
                for i, start, size, at, offset in balance([len(x[2]) for x in items], capacities)
            ]
            sequence += len(capacities)
            waiting, held = rest, held - total
            kinds = [key_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            key_kind = batch.schema.field(key).type
            for part in text_slices(batch, "text"):
                for name, words in zip(part.column(key).to_pylist(), texts_of(part, "text")):
                    ids = np.append(encoder.encode(words), np.uint32(end_id)).astype("<u4")
                    waiting.append((name, 0, ids, len(ids)))
                    held += len(ids)
                    while held >= whole:
                        yield packed(whole)
        if held:
            yield packed(held)

    return df.select(key, F.col(text).alias("text")).mapInArrow(
        run, f"`{key}` {key_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )


def piece_checksums(packed: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
