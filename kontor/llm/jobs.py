"""Corpus jobs over the tables of a folder; each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import bpe, html_text, language_id, language_model, mixing, near_documents, piece_encoding, repeated_lines, top_k, warc, whitening, word_model
from kontor.llm.storage import stored
from kontor.session import new_run_folder

VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(key: str, parts: int) -> Column:
    """Whether a row belongs to the part of the data that nothing is learned from."""
    return F.crc32(F.col(key).cast("string")) % parts == 2


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes, with its source's target."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = html_text.extract(read(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, then read all records back through the index."""
    folder = new_run_folder(spark, "warc")
    records = warc.plan_records(read(spark, root, "pages"))
    index = warc.write_archives(records, folder, "2026-07-01T00:00:00Z")
    return warc.read_records(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out("doc_id", 4))
    trees = language_id.fit(docs.filter(~F.col("held_out")))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), trees).drop("text")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    vectors = read(spark, root, "embeddings").select("vec_id", top_k.quantised(F.col("embedding")).alias("v"))
    vectors = stored(vectors, "vectors")
    return top_k.search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the 16 principal components of all vectors, one row for each component."""
    whole = F.transform(top_k.quantised(F.col("embedding")), lambda x: x + 1_000_000)
    vectors = read(spark, root, "embeddings").select("vec_id", whole.alias("x"))
    fitted = whitening.fit(vectors, "x", components=16)
    rows = whitening.whiten(vectors, fitted, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary_path()).drop("text")
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    counted = encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "token_ids"
    )
    return bpe.decode(counted, vocabulary_path()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number of pieces of every document, with digests of their ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    docs = read(spark, root, "documents").select("doc_id", "text")
    encoded = piece_encoding.encode(docs, model).select("doc_id", "token_ids")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return piece_encoding.decode(encoded, model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under the context mixer and under word counts."""
    docs = read(spark, root, "documents").select("doc_id", "text").withColumn("held_out", held_out("doc_id", 7))
    learned = docs.filter(~F.col("held_out"))
    baseline = word_model.word_scores(learned, docs)
    scored = language_model.score(docs, language_model.fit(learned)).drop("text")
    return scored.join(baseline, "doc_id").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def join_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class, number of similar texts and connected group of every document."""
    return near_documents.near_documents(read(spark, root, "documents"))


def dedupe_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that stand elsewhere, and how many were removed."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs).select("doc_id", "removed_lines", "text")
