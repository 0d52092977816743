"""Runnable jobs over a data folder: job(spark, data_dir) -> DataFrame, one per operator.

data_dir holds documents.parquet, labels.parquet, embeddings.parquet and benchmark.parquet. The tokenizer folder is
taken from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import lexical_search, license_scan, mixing, near_duplicates, permutation_search, quality, repeated_lines, sentence_pieces, token_counts, toxicity

CONTEXT_TOKENS = 4096
GOOD_ENOUGH = 0.3


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, by a checksum of its id, never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the license notices in its text."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "notices")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of CONTEXT_TOKENS."""
    docs = _table(spark, data_dir, "documents").select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")).alias("key"), "text")
    counted = token_counts.count_tokens(docs, piece_model(), "key")
    return counted.select(
        "key.doc_id", F.col("key.n_bytes").cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, tagger)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return permutation_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    encoded = sentence_pieces.encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())
    return sentence_pieces.decode_pieces(encoded.drop("text"), piece_model())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and the number of links by which its text joined the class."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return repeated_lines.remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.learn_quality(docs, _table(spark, data_dir, "labels").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
