"""SentencePiece encoding that keeps the place of every piece in the text.

The model's own compiled character map normalises a text by longest prefix and
records, for each normalised character, the source character it came from.
Encoding splits the normalised text into pieces; their running lengths, looked
up in that alignment, give each piece's byte span in the original text.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import with_text_columns


def byte_positions(text: str) -> np.ndarray:
    """Where each character of ``text`` starts in its UTF-8 bytes, then the end."""
    code = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    width = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
    return np.concatenate([[0], np.cumsum(width)])


class PieceEncoder:
    """A SentencePiece model with spans: ``encode`` gives ids, first bytes, end bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalizer = sentencepiece.SentencePieceNormalizer(model_proto=model)
        size = len(self.processor)
        self.byte = np.array([self.processor.is_byte(i) for i in range(size)])
        self.unknown = self.processor.unk_id()
        self.width = np.array([len(self.processor.id_to_piece(i).encode()) for i in range(size)], dtype=np.int64)
        self.width[self.byte] = 1

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        encoded = self.processor.encode(texts, num_threads=1)
        return [self.project(text, np.array(ids, dtype=np.int32)) for text, ids in zip(texts, encoded)]

    def project(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not len(ids):
            return ids, ids, ids
        normalised, source = self.normalizer.normalize(text, with_offsets=True)
        width = self.width[ids]
        if self.unknown in ids:  # an unknown piece is as long as what it stands for
            for i, piece in enumerate(self.processor.encode(text, out_type=str)):
                if ids[i] == self.unknown:
                    width[i] = len(piece.encode())
        at = np.concatenate([[0], np.cumsum(width)])
        # Bytes of one character that has no piece of its own: its last byte holds the span.
        character = np.searchsorted(byte_positions(normalised), at, side="right") - 1
        source = np.array(source, dtype=np.int64)
        place = byte_positions(text)[source[np.minimum(character, len(source) - 1)]].astype(np.int32)
        return ids, place[:-1], place[1:]


def lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with every whole text encoded and decoded again.

    Adds ``ids`` (no begin or end id), ``starts`` and ``ends`` (each piece's
    byte span in the original UTF-8 text, end exclusive) and ``decoded``. Null
    and empty texts have no pieces. Repeated rows stay; an existing column of
    one of these names is replaced; an empty table gives an empty table.
    """
    model = Path(model_file).read_bytes()

    def load():
        encoder = PieceEncoder(model)

        def compute(texts: list[str]) -> list[pa.Array]:
            made = encoder.encode(texts)
            decoded = [encoder.processor.decode(ids.tolist()) if len(ids) else "" for ids, _, _ in made]
            return [*(lists([x[i] for x in made]) for i in range(3)), pa.array(decoded, pa.string())]

        return compute

    new = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>", "decoded": "string"}
    return with_text_columns(df, new, load, text, keep)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """One row per document: how many ids, SHA-256 of the ids (decimal, joined
    by commas) and of the decoded text, and the bytes that the spans cover."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("ends"), F.lit(0)).cast("long").alias("covered_bytes"),
    )
