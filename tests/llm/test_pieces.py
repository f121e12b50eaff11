import hashlib
import os

import pytest
import sentencepiece

from riskloom.llm import pieces
from riskloom.llm.common import set_up
from riskloom.llm.queries import tokenizer

#: Made up for the test: spaces in a row, marks of the model itself, rare scripts.
TEXTS = [None, "", " ", "a", "two  spaces ", "▁ already▁marked", "é½ﬁ 漢字 🙂 \x00 end", "line\n\nbreak\t", "<s> </s> <unk>", "word " * 5000]


@pytest.fixture(scope="module")
def model():
    return tokenizer("piece_bpe_32k.model")


def test_ids_and_text_equal_the_librarys_and_spans_hold_every_byte(spark, model):
    set_up(spark)
    rows = [(i, x, "kept") for i, x in enumerate(TEXTS)] + [(3, "a", "kept")]
    made = pieces.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model).collect()
    assert len(made) == len(rows)
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in made:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == processor.encode(text)
        assert row["decoded"] == processor.decode(row["ids"])
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(row["starts"], row["ends"])) == data
        for piece, a, b in zip(row["ids"], row["starts"], row["ends"]):
            if not processor.is_byte(piece):
                shown = processor.id_to_piece(piece).replace("▁", " ")
                assert data[a:b].decode().replace("▁", " ") in (shown, shown[1:])


def test_digests(spark, model, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    got = {r["doc_id"]: r for r in pieces.piece_digests(pieces.encode_pieces(docs, model)).collect()}
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in docs.collect():
        ids = processor.encode(row["text"] or "")
        assert got[row["doc_id"]]["n_tokens"] == len(ids)
        assert got[row["doc_id"]]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[row["doc_id"]]["decoded_sha256"] == hashlib.sha256(processor.decode(ids).encode()).hexdigest()


def test_an_empty_table_gives_an_empty_table(spark, model):
    assert pieces.encode_pieces(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
