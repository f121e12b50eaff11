"""The subpackage's operators over the tables of a folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import forest, language, packing, pages, pieces, quality, secrets, simhash, topk, toxicity
from riskloom.llm.common import table


def tokenizer(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece round trip."""
    encoded = pieces.encode_pieces(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), keep=["doc_id"])
    return pieces.piece_digests(encoded)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = topk.quantised(table(spark, folder, "embeddings"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, live ones told from copied examples."""
    return secrets.secret_digests(secrets.find_secrets(table(spark, folder, "documents"), keep=["doc_id"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), keep=["doc_id"])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near-duplicate links and group."""
    return forest.near_vectors(table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return packing.piece_checksums(packed)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page, laid out."""
    return pages.extract_text(table(spark, folder, "pages"), keep=["page_id", "url"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.identify_language(table(spark, folder, "documents"), keep=["doc_id"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), keep=["doc_id"])
