"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored and read again
as the next stage's docs. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.llm.columns import beside_own_columns
from funnelkit.llm.jobs import piece_model
from funnelkit.llm.mixing import mixed_documents
from funnelkit.llm.near_duplicates import drop_near_duplicates
from funnelkit.llm.repeated_lines import remove_repeated_lines
from funnelkit.llm.sentence_pieces import encode_pieces
from funnelkit.llm.toxicity import learn_toxicity, score_toxicity
from funnelkit.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity tagger, learned from the labels, scores below 0.5."""
    tagger = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return beside_own_columns(docs, ("doc_id", "text"), lambda d: score_toxicity(d, tagger).where("score < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those with nothing else left go."""
    left = "removed_words = 0 or text is null or text rlike '[^ \\\\t-\\\\r]'"
    return beside_own_columns(docs, ("doc_id", "text", "n_chars"), lambda d: remove_repeated_lines(d).where(left))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their piece ids."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over documents, each stored under the session's shared folder before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
