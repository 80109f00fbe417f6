"""Prepare documents for training: drop toxic ones and copies, cut repeated passages, pack.

Each stage reads what the one before it has written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import near_duplicates, packing, queries, repeated_passages, toxicity
from tracelake.llm.staging import only_result, stored

#: Bytes from which a repeated passage is cut: 50 words take about 300, in short words less.
PASSAGE_BYTES = 250


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for names but for the text, so that no column clashes with an operator's."""
    return docs.toDF(*["text" if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones among them, does not reject."""
    model = toxicity.fit(docs, queries.table(spark, sf_dir, "labels"), F.lit(True))
    plain = _plain(docs)
    return toxicity.score(plain, model).where(F.col("score") < queries.TOXIC_FROM).select(*plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares 80 % of its five-word shingles, the one with the smallest id.

    Rows are compared by their texts, whatever their ids: copies under one id or without
    an id leave one row, different texts under one id all stay. A row without an id is
    kept only where no copy has one. Rows without words match nothing, but stay once per id.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = only_result(lambda: near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), percent=80), "document-groups")
    wordless = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = (groups.select(F.col("doc_id").alias("_row"), "n_shingles", "component_id")
            .join(rows.select("_row", "doc_id"), "_row")
            .groupBy(F.when(~wordless, F.col("component_id")).alias("group"), F.when(wordless, F.col("doc_id")).alias("wordless"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
            .select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages of PASSAGE_BYTES or more; all stay, a few with nothing left."""
    plain = _plain(docs)
    return only_result(lambda: repeated_passages.remove_repeats(plain, PASSAGE_BYTES).select(*plain.columns).toDF(*docs.columns)
                       .withColumn("n_chars", F.length("text").cast("bigint")), "cut-documents")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, queries.ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder first."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = only_result(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
