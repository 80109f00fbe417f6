"""Find stretches of words that repeat one after another, and leave one copy of each.

A run is a stretch of words in which every word equals the one ``period`` words
before it. All runs of a text come from its dictionary of basic factors: for every
power of two, equal factors of that many words get equal numbers, made from the
numbers of their two halves. Where a factor occurs again within twice its length,
the distance to that successor proposes a period. Inside a run neighbouring places
propose the same one, so an unbroken series of equal proposals is a run at its full
extent. A period is read at the smallest power of two that reaches it, which finds
every run once.

Only places whose factor occurs again in the text are kept for the next power, so
work shrinks quickly on ordinary prose. Many texts are handled at once as one sequence
of words, in which words of different texts never count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MIN_WORDS = 6
MIN_COPIES = 4
TEXT_BYTES = 1 << 22
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for every pair, equal where the pairs are equal."""
    keys = first * (int(second.max(initial=0)) + 1) + second
    return np.unique(keys, return_inverse=True)[1]


def periodic_runs(words: np.ndarray, texts: np.ndarray, min_words: int, min_copies: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, ordered by start, then period.

    ``words`` are numbers of words, ``texts`` the number of the text that each
    belongs to; a text's words are neighbours.
    """
    n = len(words)
    longest = np.bincount(texts)[texts] // min_copies if n else texts
    at, names, size = np.arange(n), _numbered(texts, words), 1
    dense, found = np.full(n, -1), []
    while len(at):
        order = np.lexsort((at, names))
        at, names = at[order], names[order]
        periods = np.diff(at)
        again = (np.diff(names) == 0) & (periods <= longest[at[:-1]])
        # A factor's successor within twice its length; longer periods are read at the next power.
        near = np.flatnonzero(again & (periods <= size) & (2 * periods > size))
        near = near[np.argsort(at[near])]
        starts, periods = at[near], periods[near]
        if len(starts):
            first = np.r_[True, (np.diff(starts) != 1) | (np.diff(periods) != 0)]
            last = np.r_[first[1:], True]
            found.append(np.stack([starts[first], starts[last] - starts[first] + periods[first] + size, periods[first]], 1))
        kept = np.r_[again, False] | np.r_[False, again]
        at, names = at[kept], names[kept]
        dense[at] = names
        halves = at[at + size < n]
        halves = halves[dense[halves + size] >= 0]
        names = _numbered(dense[halves], dense[halves + size])
        dense[at] = -1
        at, size = halves, 2 * size
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_copies * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Cut a batch so that each part has about TEXT_BYTES, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TEXT_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_copies: int = MIN_COPIES) -> DataFrame:
    """``docs`` with the periodic runs of each text, and the text without their repeats.

    Words are parted by blanks, tabs and line breaks and compared exactly. A run has
    at least ``min_words`` words and ``min_copies`` times its period, which is its
    smallest, and no neighbouring word continues it. Columns added, replacing others
    of these names:

    * ``runs``: start (word number from 0), length and period in words, by start,
      then period; runs may overlap,
    * ``collapsed``: the words joined by one blank, without those that any run holds
      after its first ``period`` words.

    A NULL, empty or blank text has no runs and is collapsed to ''. Every row comes
    back, repeated ones too. ``min_copies`` must be 3 or more. A text is handled
    whole, so a task needs memory for its longest one (about 100 bytes a word).
    """
    if min_copies < 3:
        raise ValueError("min_copies must be 3 or more")
    docs = docs.drop("runs", "collapsed")
    run_type = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))

    def part(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        split = [t.split() for t in texts]
        sizes = np.array([len(w) for w in split])
        ends = np.cumsum(sizes)
        words = [w for own in split for w in own]
        numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        text_of = np.repeat(np.arange(len(texts)), sizes)
        runs = periodic_runs(numbers, text_of, min_words, min_copies)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(edges[:-1]) == 0
        owner = text_of[runs[:, 0]]
        runs[:, 0] -= (ends - sizes)[owner]
        structs = pa.StructArray.from_arrays([pa.array(runs[:, i].copy()) for i in range(3)], names=[f.name for f in RUN])
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        collapsed = []
        for own, start, end in zip(split, (ends - sizes).tolist(), ends.tolist(), strict=True):
            mask = kept[start:end]
            collapsed.append(b" ".join(own if mask.all() else [own[i] for i in np.flatnonzero(mask).tolist()]))
        return pa.RecordBatch.from_arrays(
            [*rows.columns, pa.ListArray.from_arrays(pa.array(offsets), structs).cast(run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
            names=[*rows.schema.names, "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for start, end in _groups(texts):
                yield part(batch.slice(start, end - start), texts[start:end])

    schema = StructType([*docs.schema, StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return docs.mapInArrow(run, schema)
