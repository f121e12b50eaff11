import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from riskloom.llm import packing
from riskloom.llm.common import set_up
from riskloom.llm.queries import tokenizer

#: Made up for the test: white space of all kinds, the vocabulary's special string, one very long text.
TEXTS = [None, "", "a", "it's  12\n\n ok　\x1c!", "x <|endoftext|>y", "é🙂 漢字", "long text here. " * 20_000, " " * 1_000_000, "a" + "\n" * 1_000_000 + "b"]


def test_pieces_tile_documents_and_sequences(spark, sf0001):
    set_up(spark)
    file = tokenizer("byte_bpe_50k.json")
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(10_000 + i, x) for i, x in enumerate(TEXTS)], docs.schema)
    df = docs.unionByName(odd)
    encoder, tokens = Tokenizer.from_file(file), {}
    for row in df.collect():
        tokens[row["doc_id"]] = [*encoder.encode(row["text"] or "", add_special_tokens=False).ids, 0]
    rows = packing.piece_checksums(packing.pack_documents(df, file)).collect()
    found, sequences = {}, {}
    for r in rows:
        found.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        ids = tokens[r["doc_id"]]
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], dtype="<u4").tobytes())
    assert set(found) == set(tokens)
    for i, parts in found.items():
        at = 0
        for r in sorted(parts, key=lambda r: r["start"]):
            assert r["start"] == at and r["length"] > 0
            at += r["length"]
        assert at == len(tokens[i])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0


def test_costs_are_balanced():
    lengths = [1024] * 3 + [512] * 4 + [64] * 48
    placed = packing.balance(lengths, packing.room(sum(lengths), 1024))
    costs = {}
    for _, _, size, at, _ in placed:
        costs[at] = costs.get(at, 0) + size + size * size / 1024
    assert sum(size for _, _, size, _, _ in placed) == sum(lengths)
    assert max(costs[i] for i in list(costs)[3:]) <= 2 * min(costs.values())


def test_an_empty_table_gives_an_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer("byte_bpe_50k.json")).count() == 0
