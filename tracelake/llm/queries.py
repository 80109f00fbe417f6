"""Ready-to-run corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import (
    embedding_dedup,
    language_model,
    licence_share,
    licences,
    near_duplicates,
    packing,
    pieces,
    repeated_passages,
    toxicity,
    url_filter,
    vector_search,
)
from tracelake.llm.staging import only_result

#: (host, path, verdict) of the crawl's URL lists.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
TOXIC_FROM = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def ranks_file(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, sf_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of three folds in four."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"), fold(F.col("doc_id"), 4) != 2)
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048; ids as a checksum."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), ranks_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def licence_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, and lines in them, that are a known licence text."""
    return licences.scan_licences(table(spark, sf_dir, "documents"), licences.known_licences(spark))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = table(spark, sf_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(table(spark, sf_dir, "embeddings"), 0.98)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), percent=85)


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_and_check(table(spark, sf_dir, "documents"), model)


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes or more."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return only_result(lambda: repeated_passages.remove_repeats(docs, 400).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256")), "repeated-passages")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from four folds in five."""
    held_out = fold(F.col("doc_id"), 5) == 1
    return language_model.score_documents(table(spark, sf_dir, "documents"), ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def corpus_licence_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source, the share of documents with a licence or notice, to decide which may be used."""
    return licence_share.licence_share(table(spark, sf_dir, "documents"))
