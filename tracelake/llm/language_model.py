"""Score documents with a recurrent language model trained on the corpus itself.

Word counts come from all training documents, and the network sees each of them
once: it first learns on a few in one task, then every task trains its own copy
on its documents, and the copies are averaged. Starting from a common, already
trained network keeps the copies close enough for an average to make sense.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.recurrent import END, ENDINGS, Recurrent, new_weights
from tracelake.llm.staging import stored

FREQUENT = 512
DICTIONARY = 200_000
FIRST_DOCUMENTS = 2_000
FIRST_PASSES = 3
AVERAGING_TASKS = 16


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, parted by blank, tab and line-break bytes."""
    return (text or "").encode().lower().split()


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


class Vocabulary:
    """Counts of the most frequent words, and totals per ending for the rest.

    Number 0 is the end of a document; words from ``FREQUENT`` on are predicted by
    their ending. A word outside the dictionary has number -1.
    """

    def __init__(self, words: list[bytes], counts: list[int], documents: int, endings: np.ndarray, distinct: np.ndarray):
        self.number = {w: i + 1 for i, w in enumerate(words)}
        self.counts = np.array([documents, *counts], np.float64)
        size = max(FREQUENT, len(self.counts))
        self.counts = np.concatenate([self.counts, np.zeros(size - len(self.counts))])
        self.ending = np.array([0, *(_ending(w) for w in words), *[0] * (size - len(words) - 1)])
        frequent = self.counts[:FREQUENT]
        self.tokens = int(endings.sum() + documents)
        self.distinct = int(distinct.sum()) + (documents > 0)
        inside = self.ending[1:min(FREQUENT, len(words) + 1)]
        self.ending_tokens = endings - np.bincount(inside, frequent[1:len(inside) + 1], ENDINGS)
        self.ending_words = distinct - np.bincount(inside, minlength=ENDINGS)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, [-1] * len(words)), np.int32, len(words))

    def network_input(self, words: list[bytes], numbers: np.ndarray) -> np.ndarray:
        """The network's symbol for each word, and the end."""
        symbols = np.where(numbers < FREQUENT, numbers, FREQUENT + self.ending[numbers])
        for i in np.flatnonzero(numbers < 0).tolist():
            symbols[i] = FREQUENT + _ending(words[i])
        return np.append(symbols, END).astype(np.int32)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column("text"):
                found.update(words_of(text.as_py()))
            words, counts = list(found), list(found.values())
            for i in range(0, len(words), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(words[i:i + (1 << 16)], pa.binary()), pa.array(counts[i:i + (1 << 16)], pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame) -> DataFrame:
    """Words above the lowest frequency that leaves at most DICTIONARY of them, most frequent first.

    Frequencies are told apart to a sixteenth of a power of two, so finding that
    limit needs about a thousand numbers, whatever the number of words.
    """
    level = F.floor(F.log2("n") * 16)
    lowest, words = 1 << 20, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        words += row["count"]
        if words > DICTIONARY:
            break
        lowest = row["level"]
    return counts.where(level >= lowest).orderBy(F.desc("n"), "word")


def _trained(docs: DataFrame, vocabulary, weights: dict[str, np.ndarray], passes: int) -> dict[str, np.ndarray]:
    """Train a copy of the network in every task of ``docs`` and average them by the words they saw."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    sizes = {k: v.size for k, v in weights.items()}

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Recurrent(shared.value), 0
        for batch in batches:
            documents = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                documents.append(vocabulary.value.network_input(words, vocabulary.value.numbers(words)))
            for _ in range(passes):
                network.learn(documents)
            seen += sum(map(len, documents))
        if seen:
            flat = np.concatenate([network.w[k].ravel() for k in sizes]).astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([flat.tobytes()], pa.binary())], names=["seen", "weights"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = 0, np.zeros(sum(sizes.values()))
        for pdf in batches:
            for n, flat in zip(pdf.seen, pdf.weights, strict=True):
                seen, total = seen + n, total + np.frombuffer(flat)
        yield pd.DataFrame({"seen": [seen], "weights": [total.tobytes()]})

    copies = docs.select("text").mapInArrow(train, "seen bigint, weights binary")
    parts = copies.repartition(AVERAGING_TASKS).mapInPandas(add, "seen bigint, weights binary").collect()
    seen = sum(p["seen"] for p in parts)
    if not seen:
        return weights
    total = sum(np.frombuffer(p["weights"]) for p in parts) / seen
    cuts = np.cumsum(list(sizes.values()))[:-1]
    return {k: part.reshape(weights[k].shape).astype(np.float32) for k, part in zip(sizes, np.split(total, cuts), strict=True)}


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text, under the network and under word frequencies.

    The model learns from the rows for which ``learn`` holds. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. NULL and empty texts are an end
    alone. Repeated rows are scored alike, and all of them count in training.
    Other columns are ignored. Without training rows every token is unknown.

    The driver and the tasks hold the DICTIONARY most frequent words; the counts
    of all others are joined to the documents that use them.
    """
    spark = docs.sparkSession
    training = docs.where(F.coalesce(learn, F.lit(False))).select("doc_id", "text")
    counts = stored(_word_counts(training), "word-counts")
    top = _most_frequent(counts).collect()

    @F.pandas_udf("int")
    def ending(words: pd.Series) -> pd.Series:
        return words.map(lambda w: _ending(bytes(w))).astype("int32")

    per_ending = counts.groupBy(ending("word").alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    totals, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in per_ending:
        totals[row["e"]], distinct[row["e"]] = row["n"], row["v"]
    known = Vocabulary([bytes(r["word"]) for r in top], [r["n"] for r in top], training.count(), totals, distinct)
    vocabulary = spark.sparkContext.broadcast(known)

    weights = new_weights(known.counts[:FREQUENT], np.maximum(known.ending_tokens, 0))
    first = training.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_DOCUMENTS).distinct()
    weights = _trained(training.join(F.broadcast(first), "doc_id").repartition(1), vocabulary, weights, FIRST_PASSES)
    network = spark.sparkContext.broadcast(_trained(training, vocabulary, weights, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, model = vocabulary.value, Recurrent(network.value)
        log_counts = np.log10(words_known.counts + 0.5)
        share = np.log10(words_known.ending_tokens + 0.5 * (words_known.ending_words + 1))
        for batch in batches:
            documents, rows = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                numbers = words_known.numbers(words)
                symbols = words_known.network_input(words, numbers)
                documents.append(symbols)
                by_ending = symbols[symbols >= FREQUENT] - FREQUENT
                rare = Counter([words[i] for i in np.flatnonzero(numbers < 0).tolist()])
                found = numbers[numbers >= 0]
                rows.append((len(words) + 1, len(found) + int(words_known.counts[END] > 0),
                             float(log_counts[found].sum() + log_counts[END]),
                             float(log_counts[found[found >= FREQUENT]].sum() - share[by_ending].sum()),
                             [{"word": w, "times": n} for w, n in rare.items()]))
            scores = model.score(documents) / np.log(10)
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), *columns],
                                             names=["doc_id", "network", "n_tokens", "n_known", "base", "within", "rare"])

    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))]
    scored = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, network double, n_tokens bigint, n_known bigint, base double, within double, rare array<struct<word binary, times bigint>>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")

    uses = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    rare = (uses.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known")))
    more = F.coalesce("more", F.lit(0.0))
    size = float(np.log10(known.tokens + 0.5 * (known.distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * size).alias("base_score"),
        (F.col("network") + F.col("within") + more).alias("score"))
