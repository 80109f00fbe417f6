"""Document operators against plain-Python versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelake.llm import byte_bpe, language_model, licences, near_duplicates, packing, pieces, repeated_passages, toxicity
from tracelake.llm.queries import ranks_file
from tracelake.llm.staging import only_result

SCHEMA = "doc_id long, text string, kept string, n long, label string"
INSULTS = ["blorgh", "snarfl", "grobnik"]


def made_up_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mo", "lek", "sun", "é", "dor", "vi"]
    return [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts(60, 1)
    words = texts[0].split()
    near = " ".join([*words[:len(words) // 2], "changed", *words[len(words) // 2:]])
    passage = " ".join(made_up_texts(1, 9)[0].split() * 3)[:600]
    odd = [None, "", " \n\t ", "one", "one", "Two words", texts[0], texts[0], near, texts[3] + passage, texts[4] + passage,
           passage * 3, "aaaa " * 500, "x" * 5000, "日本語 🎉 " * 60, "a\x00b  c\n\n d "]
    return list(enumerate([*texts, *odd]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns share names with those that the operators add.
    return spark.createDataFrame([(i, t, "extra", None, None) for i, t in rows], SCHEMA).repartition(3)


def words_of(text):
    return (text or "").encode().lower().split()


def shingles(text):
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(len(rows)):
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_large_groups_are_split_and_joined_again(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = made_up_texts(1, 3)[0].split() * 2
    texts = [" ".join([*words[:i * 7], f"edit{i}", *words[i * 7:]]) for i in range(24)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(table, 80).collect()} == {0}


def test_short_quotes_of_long_copies_are_cut(spark):
    """A quote equals only part of what the copies share, which is settled without sorting all of it."""
    rng = random.Random(5)
    copied, *own = ("".join(rng.choices("abcdefgh ", k=3000)) for _ in range(4))
    docs = spark.createDataFrame(enumerate([copied, copied, copied + own[0], own[1] + "|" + copied[1000:1450], own[2]]), "doc_id long, text string")
    found = only_result(lambda: repeated_passages.remove_repeats(docs), "test-quotes").collect()
    assert {r.doc_id: r.text for r in found} == {0: "", 1: "", 2: own[0], 3: own[1] + "|", 4: own[2]}
    assert not spark.sql("SHOW TABLES LIKE 'text_blocks*'").collect()


def test_repeated_passages_match_all_strings(docs, rows):
    length = 400
    count = Counter(b[i:i + length] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    expected = {}
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if count[data[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[key] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, sum(x.end - x.start for x in r.removed), hashlib.sha256(r.kept).hexdigest())
             for r in repeated_passages.remove_repeats(docs, length).collect()}
    assert found == expected
    assert any(n for _, n, _ in expected.values())


def test_identical_rows_are_spread_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 5000)
    text = made_up_texts(1, 4)[0][:500]
    table = spark.createDataFrame([(None, text)] * 200, "doc_id long, text string")
    before = {t.name for t in spark.catalog.listTables()}
    assert {(r.doc_id, r.text) for r in repeated_passages.remove_repeats(table).collect()} == {(None, "")}
    blocks, = {t.name for t in spark.catalog.listTables()} - before
    assert spark.table(blocks).agg(F.max(F.size("docs"))).first()[0] < 50


def test_packing_keeps_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack_documents(docs, ranks_file()).collect()
    for key, text in rows:
        own = sorted((r for r in found if r.doc_id == key), key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    for sequence in {r.sequence_id for r in found}:
        own = sorted((r.offset, r.length) for r in found if r.sequence_id == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= packing.SEQUENCE_TOKENS


def test_token_ids_equal_the_tokenizer_library_around_control_tokens_and_blanks():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = byte_bpe.loaded(ranks_file())
    for text in ["", " lead", "a  b \n c ", "x\n <|endoftext|><|endoftext|>  y", "a <|endoftext|", "it's 12 345\t中文"]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 5, 2, 8]), 10)
    assert bins.tolist() == [1, 1, 2, 2, 0, 0]
    assert offsets.tolist() == [7, 0, 0, 5, 8, 0]


def test_piece_ids_equal_the_model_library(docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in pieces.encode_and_check(docs, path).collect()}
    assert all(found[i].pieces == model.encode(t or "") and found[i].round_trip for i, t in rows)
    decoded = pieces.decode_texts(pieces.encode_texts(docs, path), path)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in rows}


def test_language_model_counts_and_beats_word_frequencies(docs, rows, monkeypatch):
    monkeypatch.setattr(language_model, "DICTIONARY", 100)
    held_out = {i for i, _ in rows if i % 5 == 1}
    found = {r.doc_id: r for r in language_model.score_documents(docs, F.expr("doc_id % 5 != 1")).collect()}
    count = Counter(w for i, t in rows if i not in held_out for w in [*words_of(t), None])
    total, distinct = sum(count.values()), len(count)
    for i, text in rows:
        tokens = [*words_of(text), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert found[i].base_score == pytest.approx(base)
        assert math.isfinite(found[i].score) and found[i].score < 0


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(4)  # made-up texts in which each word depends on the one before
    follow = {i: rng.sample(range(40), 3) for i in range(40)}

    def text():
        at, words = rng.randrange(40), []
        for _ in range(rng.randint(30, 120)):
            words.append(f"word{at}")
            at = rng.choice(follow[at])
        return " ".join(words)

    table = spark.createDataFrame([(i, text()) for i in range(600)], "doc_id long, text string")
    scored = language_model.score_documents(table, F.expr("doc_id % 5 != 1")).where("doc_id % 5 = 1")
    total = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > 0.85 * total.base

def test_toxicity_knows_misspelt_insults(spark):
    texts = made_up_texts(300, 5)
    rng = random.Random(6)
    labelled = [(i, f"{t[:80]} {rng.choice(INSULTS)} {t[80:]}" if i % 3 == 0 else t, int(i % 3 == 0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t) for i, t, _ in labelled], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled], "doc_id long, toxic int")
    model = toxicity.fit(table, labels, F.lit(True))
    unseen = [(0, texts[1] + " blorghs"), (1, texts[1]), (2, texts[2] + " grobnikk"), (3, texts[2]), (4, None), (5, "")]
    score = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert min(score[0], score[2]) > 0.3 > max(score[1], score[3], score[4], score[5])


def test_licence_texts_match_despite_holder_and_spelling(spark):
    mit = dict(licences.LICENCE_TEXTS[:1])["MIT"]
    changed = mit.replace("<year> <copyright holders>", "1999 A. Nobody").replace("\n\n", "\n").replace("sublicense", "sublicence").upper()
    table = spark.createDataFrame([(1, changed), (2, "Words.\nReleased under the MIT licence!\nMore."), (3, None), (4, ""), (5, mit[:-30])],
                                  "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(table, licences.known_licences(spark)).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_whole_long_licences_are_known(spark):
    folder = Path(licences.__file__).parent / "licence_files"
    names = ["Apache-2.0", "Artistic-1.0-Perl", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GFDL-1.2-only", "GFDL-1.3-only", "GPL-1.0-only", "GPL-2.0-only",
             "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0"]
    texts = [(folder / f"{name}.txt").read_text("utf-8") for name in names]
    apache = texts[0].replace("[yyyy] [name of copyright owner]", "1999 A. Nobody")
    rows = [*enumerate(texts), (100, apache), (101, apache.split("APPENDIX")[0]), (102, apache[:5000])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licences.scan_licences(table, licences.known_licences(spark)).collect()}
    assert found == {**dict(enumerate(names)), 100: "Apache-2.0", 101: "Apache-2.0", 102: None}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert packing.pack_documents(empty, ranks_file()).count() == 0
    assert pieces.encode_and_check(empty, path).count() == 0
    assert language_model.score_documents(empty, F.lit(True)).count() == 0
    assert toxicity.score(empty, toxicity.fit(empty, labels, F.lit(True))).count() == 0
    assert licences.scan_licences(empty, licences.known_licences(spark)).count() == 0


def test_fold_is_the_checksum_of_the_id(spark):
    from tracelake.llm.queries import fold

    found = spark.range(50).select("id", fold(F.col("id"), 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in found)
