"""Toxicity scores from averaged subword embeddings.

Every character n-gram of a word has a vector (looked up by hash); a window of
words is the average of its n-gram vectors, and a linear softmax over two
classes reads it. Vectors and softmax are trained together. Misspelt and unseen
words share most n-grams with known ones, so they share their meaning.

A document is judged by its most toxic window: one insult in a long text counts
as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIM = 8
WINDOW = 2
BATCH = 64
MAX_TRAINING_ROWS = 12_000
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1000


def _gram_buckets(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """N-gram buckets of a text in word order, the word number of each, and the number of words.

    A-Z are lower-cased; words are runs of non-blank bytes, and a blank on either
    side belongs to the word, so that prefixes and suffixes are n-grams of their own.
    """
    raw = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8)
    blank = raw == 32
    word = np.cumsum(blank) - 1
    codes = raw.astype(np.uint32)
    ids, owners = [], []
    h = codes * np.uint32(0x9E3779B1)
    for n in range(2, max(GRAMS) + 1):
        h = (h[:-1] ^ codes[n - 1:]) * np.uint32(0x85EBCA6B) + np.uint32(n)
        if n in GRAMS:
            inside = word[n - 2:-1] == word[:len(h)]  # no blank but at the ends
            ids.append((h[inside] >> np.uint32(15)).astype(np.int32))
            owners.append(word[:len(h)][inside])
    ids, owners = np.concatenate(ids), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return ids[order], owners[order], int(blank.sum()) - 1


class Words:
    """Distinct words with their n-grams; texts become lists of word numbers."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = {}

    def read(self, text: bytes) -> np.ndarray:
        number = self.number
        return np.array([number.setdefault(w, len(number)) for w in text.lower().split()], np.int32)

    def split(self) -> None:
        """Find the n-grams of all words read so far."""
        self.grams, owners, _ = _gram_buckets(b" ".join(self.number))
        self.sizes = np.bincount(owners, minlength=len(self.number)).astype(np.int32)
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes

    def values(self, table: np.ndarray) -> np.ndarray:
        """Sum of ``table`` over the n-grams of each word."""
        total = np.concatenate([[0.0], np.cumsum(table[self.grams], dtype=np.float64)])
        return total[self.starts + self.sizes] - total[self.starts]


def _window_scores(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Average n-gram value of each run of WINDOW words, half overlapping; one entry per word goes in."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    count = np.concatenate([[0], np.cumsum(sizes)])
    start = np.arange(0, max(1, len(values) - WINDOW // 2), WINDOW // 2)
    end = np.minimum(start + WINDOW, len(values))
    return (total[end] - total[start]) / np.maximum(count[end] - count[start], 1)


def _pieces(text: bytes) -> Iterator[bytes]:
    """Parts of at most about SLICE_BYTES, cut at blanks and overlapping by a window's length."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        cut = max(text.rfind(b" ", start + SLICE_BYTES // 2, start + SLICE_BYTES), start + SLICE_BYTES // 2)
        yield text[start:cut]
        start = max(start + 1, cut - 256 * WINDOW)
    yield text[start:]


def logits(texts: list[str | None], table: np.ndarray, bias: float) -> np.ndarray:
    """Log odds of each text's most toxic window; a text without words gets the lowest value there is."""
    words, parts, owner = Words(), [], []
    for i, text in enumerate(texts):
        for piece in _pieces((text or "").encode()):
            numbers = words.read(piece)
            if len(numbers):
                parts.append(numbers)
                owner.append(i)
    best = np.full(len(texts), min(0.0, float(table.min())))
    if parts:
        words.split()
        values, seen = words.values(table), np.full(len(texts), -np.inf)
        for i, numbers in zip(owner, parts, strict=True):
            seen[i] = max(seen[i], _window_scores(values[numbers], words.sizes[numbers]).max())
        best = np.where(np.isfinite(seen), seen, best)
    return best + bias


def _first_guess(docs: list[tuple], words: Words) -> np.ndarray:
    """How much more often each n-gram is in toxic documents, in standard errors; picks the first windows."""
    found = np.zeros((2, BUCKETS))
    used = np.zeros((2, len(words.sizes)))
    for numbers, label in docs:
        used[int(label), np.unique(numbers)] += 1
    for label in (0, 1):
        found[label] = np.bincount(words.grams, np.repeat(used[label], words.sizes), BUCKETS)
    n = np.array([max(1, sum(d[1] == label for d in docs)) for label in (0, 1)])
    share = (found.sum(axis=0) + 1) / n.sum()
    return (found[1] / n[1] - found[0] / n[0]) / np.sqrt(share * (1 / n[0] + 1 / n[1]))


def train(texts: list[str | None], toxic: np.ndarray, steps: int = 1500, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit n-gram vectors and the softmax together; returns each n-gram's log-odds share and the bias.

    Each pass picks every document's currently most toxic window and takes one
    Adagrad step per small batch of those windows. A softmax over two classes
    depends on the difference of its weight vectors only, and the product of an
    n-gram's vector with that difference is all that scoring needs.
    """
    random = np.random.default_rng(seed)
    words = Words()
    docs = [(words.read((text or "").encode()), float(label)) for text, label in zip(texts, toxic, strict=True)]
    docs = [d for d in docs if len(d[0])]
    if docs:
        words.split()
    vectors = random.normal(0, 0.001, (BUCKETS, DIM)).astype(np.float32)
    weights = random.normal(0, 1.0, (2, DIM)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen, seen_w = np.full((BUCKETS, 1), 1e-6, np.float32), np.full((2, DIM), 1e-6, np.float32)
    for epoch in range(-(-steps * BATCH // len(docs)) if docs else 0):
        values = words.values(vectors @ (weights[1] - weights[0]) if epoch else _first_guess(docs, words))
        picked = []
        for numbers, label in docs:
            at = int(_window_scores(values[numbers], words.sizes[numbers]).argmax()) * (WINDOW // 2)
            grams = [words.grams[words.starts[w]:words.starts[w] + words.sizes[w]] for w in numbers[at:at + WINDOW]]
            ids = np.concatenate(grams)
            if len(ids):
                picked.append((ids, label))
        for batch in np.array_split(random.permutation(len(picked)), max(1, len(picked) // BATCH)):
            ids = np.concatenate([picked[i][0] for i in batch])
            sizes = np.array([len(picked[i][0]) for i in batch])
            labels = np.array([picked[i][1] for i in batch], np.float32)
            starts = np.cumsum(sizes) - sizes
            mean = np.add.reduceat(vectors[ids], starts) / sizes[:, None]
            logits = mean @ weights.T + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels.astype(int)] -= 1
            grad_w = error.T @ mean / len(batch)
            grad_v = np.repeat(error @ weights / sizes[:, None], sizes, axis=0)
            unique, where = np.unique(ids, return_inverse=True)
            summed = np.stack([np.bincount(where, grad_v[:, d], len(unique)) for d in range(DIM)], axis=1).astype(np.float32)
            seen[unique] += (summed ** 2).mean(axis=1, keepdims=True)
            vectors[unique] -= 0.1 * summed / np.sqrt(seen[unique])
            seen_w += grad_w ** 2
            weights -= 0.05 * grad_w / np.sqrt(seen_w)
            bias -= 0.05 * error.mean(axis=0)
    return (vectors @ (weights[1] - weights[0])).astype(np.float32), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``max_rows`` labelled documents for which ``learn`` holds.

    The rows are those with the smallest hash of their id. One task trains; the
    driver only gets the finished table (BUCKETS floats). Without any labelled
    row the model is neutral.
    """
    spark = docs.sparkSession
    chosen = (labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_label")

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "_label": []}), *batches]).sort_values("doc_id", kind="stable")
        table, bias = train(list(data.text), data._label.to_numpy(dtype=float))
        yield pd.DataFrame({"table": [table.tobytes()], "bias": [bias]})

    found = rows.repartition(1).mapInPandas(fit_all, "table binary, bias double").collect()
    if not found:
        return np.zeros(BUCKETS, np.float32), 0.0
    return np.frombuffer(found[0]["table"], np.float32), found[0]["bias"]


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        found = [logits(list(texts[i:i + SLICE_TEXTS]), *shared.value) for i in range(0, len(texts), SLICE_TEXTS)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *found]), -500, 500))))

    return docs.withColumn("score", probability(F.col(text)))
