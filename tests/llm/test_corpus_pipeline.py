"""Stages of the corpus preparation one after another; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tracelake.llm import byte_bpe
from tracelake.llm.queries import ranks_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=5)) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "test", len(t or "")) for i, t in rows], SCHEMA)


def test_a_repeated_passage_of_fifty_words_is_cut(spark):
    passage = made_up_text(51, 1)
    assert len(passage) < 400
    own = [made_up_text(100, seed) for seed in (2, 3)]
    docs = documents(spark, [(i, f"{text}\n{passage}") for i, text in enumerate(own)])
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert {i: r.text for i, r in found.items()} == dict(enumerate(own))
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_copies_leave_one_row_and_rows_without_id_stay(spark, tmp_dir, monkeypatch):
    texts = {name: made_up_text(120, seed) for seed, name in enumerate(["copied", "unnamed", "unnamed twice", "both", "first", "second"], 10)}
    rows = [(1, texts["copied"]), (1, texts["copied"]), (None, texts["unnamed"]), (None, texts["unnamed twice"]), (None, texts["unnamed twice"]),
            (None, texts["both"]), (5, texts["both"]), (4, texts["both"]), (6, texts["first"]), (6, texts["second"]), (7, ""), (7, ""), (None, None)]
    documents(spark, rows).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline.queries, "TOXIC_FROM", 1.0)  # without labels every text scores 0.5
    found = Counter((r.doc_id, r.ids) for r in corpus_pipeline.run(spark, tmp_dir).collect())
    encoder = byte_bpe.loaded(ranks_file())
    expected = [(1, texts["copied"]), (None, texts["unnamed"]), (None, texts["unnamed twice"]), (4, texts["both"]),
                (6, texts["first"]), (6, texts["second"]), (7, ""), (None, "")]
    assert found == Counter((i, encoder.encode(t) + np.array([1], "<u4").tobytes()) for i, t in expected)


def test_clashing_columns_stay_and_an_empty_table_gives_no_pieces(spark, tmp_dir):
    text = made_up_text(5, 30)
    docs = documents(spark, [(1, text)]).withColumns({"score": F.lit("own"), "kept": F.lit(7), "removed": F.lit(None).cast("string")})
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, tmp_dir)
    assert docs.collect() == [(1, text, "en", "test", len(text), "own", 7, None)]
    documents(spark, []).write.parquet(f"{tmp_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
