"""Preparing a training corpus: from raw documents to token ids.

``run(spark, root)`` reads the documents below ``root`` and applies the stages in
order. What a stage returns is written as Parquet to a new folder of the shared
checkpoint directory and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import bpe, language_id, mixing, near_documents, repeated_lines
from kontor.llm.jobs import read, vocabulary_path
from kontor.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no known language: null, without a letter, or as likely in several languages."""
    scored = language_id.predict(docs, language_id.fit(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)
    return scored.filter(known).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that stand elsewhere, and documents of which nothing is left."""
    cleaned = repeated_lines.remove_repeated_lines(docs)
    cleaned = cleaned.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of similar ones."""
    groups = near_documents.near_documents(docs).filter("doc_id = group_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and drop documents so that the sources have their target weights."""
    return mixing.emit(mixing.mix(docs), docs.columns)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    encoded = bpe.encode(docs, vocabulary_path()).select("doc_id", "source", "token_ids")
    return bpe.decode(encoded, vocabulary_path(), readable=True).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-document join", keep_one_of_near_documents),
    ("source mixing", mix_to_target_weights),
    ("BPE encoding", encode_to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
