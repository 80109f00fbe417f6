"""Remove passages that repeat anywhere in the corpus, found by sorting suffixes.

Every byte position starts a suffix. Two suffixes that agree for ``length`` bytes
are neighbours in sorted order, so sorting finds all repeats. Sorting every suffix
of a large corpus at once is out of reach, so a sample settles most of them, and one
bucket of suffixes is sorted at a time:

1. A difference cover marks a few positions in every PERIOD such that any two
   suffixes have marked positions at the same distance. The marked suffixes are
   sorted by their first ``length - PERIOD + 1`` bytes. A suffix can only repeat for
   ``length`` bytes if a marked position within its first PERIOD bytes ties.
2. The tied marks are sorted once more, by ``length + PERIOD - 1`` bytes. Where one
   ties again, all PERIOD suffixes from there on repeat, and need no sorting of their own.
3. What is left, mostly the ends of repeats, is sorted to ``length`` bytes, together
   with one copy of what step 2 has settled, as a left-over suffix may equal it.

Order within a bucket is that of 64-bit fingerprints instead of the letters, as
only neighbours that are equal matter. Buckets hold equal shares of the
fingerprints, so a passage that a third of all documents share weighs no more
than another, and each task's memory is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tracelake.llm.runs import group_runs
from tracelake.llm.shingles import mix
from tracelake.llm.staging import stored, stored_buckets

#: Steps between the marks of a difference cover modulo 181 (Colbourn and Ling's scheme for r = 2).
STEPS = [1, 1, 3, 5, 5, 11, 11, 11, 11, 11, 6, 6, 6, 1, 1]
PERIOD = 2 * sum(STEPS) + 1
MARKED = np.isin(np.arange(PERIOD), np.cumsum([0, *STEPS]))
BLOCK_BYTES = 1 << 22
#: Fingerprints are made for pieces that fit a core's cache.
CHUNK_BYTES = 1 << 15
BUCKET_KEYS = 1 << 21
#: Spark's own limit is 100,000 buckets a table; beyond it, each holds more blocks.
TABLE_BUCKETS = 50_000
_FOLD = np.random.default_rng(22).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit fingerprint of the ``length`` bytes at each position; the last positions are missing."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    h = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data),), (1,)).copy()
    size, step = 8, 0
    while size < length:
        shift = min(size, length - size)  # halves may overlap
        second = h[shift:]
        h = h[:len(second)] * _FOLD[step]
        h ^= h >> np.uint64(29)
        h += second * _FOLD[step + 1]
        h ^= h >> np.uint64(32)
        size, step = size + shift, step + 2
    return mix(h[:max(0, len(data) - length + 1)])


def _fingerprints_at(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints at the ascending positions ``at``, for one chunk of ``data`` at a time."""
    keys = np.zeros(len(at), np.uint64)
    for start in range(0, len(data), CHUNK_BYTES):
        lo, hi = np.searchsorted(at, [start, start + CHUNK_BYTES])
        if lo < hi:
            keys[lo:hi] = _fingerprints(data[start:start + CHUNK_BYTES + length - 1], length)[at[lo:hi] - start]
    return keys


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the first place of each, every key's place among them, and their counts."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)]
    starts = np.flatnonzero(new)
    where = np.empty(len(keys), np.int64)
    where[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, starts) if len(starts) else order
    return ordered[starts], first, where, np.diff(np.r_[starts, len(keys)])


class Keys:
    """Fingerprints of some positions of a block, as sent to the buckets that sort them.

    ``brief`` keeps 32 bits beside the bucket's own, for ties that are only a first sieve.
    """

    def __init__(self, keys: np.ndarray, buckets: int, known: np.ndarray | None = None, brief: bool = False):
        if brief:
            keys = _bucket(keys, buckets).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)
        self.unique, self.first, self.where, count = _grouped(keys)
        self.twice = count > 1
        if known is not None:
            self.twice |= np.bincount(self.where, known, len(count)) > 0
        bucket = self.unique >> np.uint64(32) if brief else _bucket(self.unique, buckets)
        self.sent = self.unique.astype(np.uint32) if brief else self.unique
        self.cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)] if len(bucket) else [0]
        self.buckets = bucket[self.cuts[:-1]].astype(np.int64).tolist()

    def requests(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Per bucket: its sorted distinct keys, and which of them are known to occur more than once."""
        for bucket, lo, hi in zip(self.buckets, self.cuts[:-1], self.cuts[1:], strict=True):
            yield bucket, self.sent[lo:hi].tobytes(), np.packbits(self.twice[lo:hi]).tobytes()

    def answers(self, replies: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each position: whether it ties with another, and whether it is the first of those that tie."""
        bits = [np.unpackbits(np.frombuffer(replies[bucket], np.uint8), count=2 * (hi - lo)).reshape(2, -1)
                for bucket, lo, hi in zip(self.buckets, self.cuts[:-1], self.cuts[1:], strict=True)]
        tied, leads = np.concatenate([np.zeros((2, 0), np.uint8), *bits], axis=1).astype(bool)
        first = np.zeros(len(self.where), bool)
        first[self.first[tied & leads]] = True
        return tied[self.where], first


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


class Block:
    """Texts of some documents as one byte array, with the suffixes that each step sorts."""

    def __init__(self, docs: pa.StructArray, length: int, buckets: dict[str, int]):
        texts = [t or b"" for t in docs.field("text").cast(pa.binary()).to_pylist()]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        self.length, self.buckets = length, buckets

    def _fits(self, size: int) -> np.ndarray:
        """Positions whose next ``size`` bytes lie in one document."""
        starts = np.r_[0, self.ends[:-1]]
        long = self.ends - starts >= size
        return self._covered(starts[long], self.ends[long] - size + 1)

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(edges, np.maximum(starts, 0), 1)
        np.add.at(edges, np.minimum(ends, len(self.data)), -1)
        return np.cumsum(edges[:-1], dtype=np.int32) > 0

    def marks(self) -> Keys:
        """Step 1: the cover sample."""
        size = self.length - PERIOD + 1
        self.at = np.flatnonzero(np.resize(MARKED, len(self.data)) & self._fits(size))
        return Keys(_fingerprints_at(self.data, self.at, size), self.buckets["marks"], brief=True)

    def long_marks(self, replies: dict[str, dict]) -> Keys:
        """Step 2: the sample's ties, to their longer depth."""
        tied, _ = self.marks().answers(replies["marks"])
        self.tied, size = self.at[tied], self.length + PERIOD - 1
        self.at = self.tied[self._fits(size)[self.tied]]
        return Keys(_fingerprints_at(self.data, self.at, size), self.buckets["long_marks"])

    def suffixes(self, replies: dict[str, dict]) -> Keys:
        """Step 3: suffixes that may repeat and are not settled, and one copy of those that are."""
        tied, first = self.long_marks(replies).answers(replies["long_marks"])
        self.settled = self._covered(self.at[tied], self.at[tied] + PERIOD)
        copy = self._covered(self.at[first], self.at[first] + PERIOD)
        open_ = self._covered(self.tied - PERIOD + 1, self.tied + 1) & self._fits(self.length) & ~self.settled
        self.at = np.flatnonzero(open_ | copy)
        return Keys(_fingerprints_at(self.data, self.at, self.length), self.buckets["suffixes"], known=copy[self.at])

    def repeated(self, replies: dict[str, dict]) -> np.ndarray:
        """Which bytes a repeated string of ``length`` bytes covers."""
        tied, _ = self.suffixes(replies).answers(replies["suffixes"])
        self.settled[self.at[tied]] = True
        at = np.flatnonzero(self.settled)
        return self._covered(at, at + self.length)


def _sort_buckets(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
    """Sort each bucket's suffixes and tell every block which of its own tie, and which of these come first."""
    for group in group_runs(batches, ["bucket"]):
        keys = [np.frombuffer(k, kind) for k in group["keys"].to_pylist()]
        twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(k)) for t, k in zip(group["twice"].to_pylist(), keys, strict=True)]
        _, first, where, count = _grouped(np.concatenate(keys))
        known = np.bincount(where, np.concatenate(twice), len(count)) > 0
        tied = (known | (count > 1))[where]
        leads = np.zeros(len(where), bool)
        leads[first] = True
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        masks = [np.packbits(np.r_[t, f]).tobytes() for t, f in zip(np.split(tied, cuts), np.split(leads, cuts), strict=True)]
        yield pa.RecordBatch.from_arrays([group["block"].combine_chunks(), group["bucket"].combine_chunks(), pa.array(masks, pa.binary())],
                                         names=["block", "bucket", "tied"])


def _text_blocks(docs: DataFrame, total: int) -> DataFrame:
    """``docs`` in rows of about BLOCK_BYTES of text, filled in the order in which they are read."""
    schema = StructType([StructField("block", LongType()), StructField("docs", ArrayType(docs.schema))])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            rows = pa.StructArray.from_arrays(rows.columns, fields=list(rows.schema))
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)],
                                              names=["block", "docs"])

        for batch in batches:
            sizes = np.array([len(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()])
            start = 0
            for i, n in enumerate(sizes.tolist()):
                if size and size + n > BLOCK_BYTES:
                    parts.append(batch.slice(start, i - start))
                    yield block()
                    number, parts, size, start = number + 1, [], 0, i
                size += n
            parts.append(batch.slice(start))
        if sum(p.num_rows for p in parts):
            yield block()

    # Bucketed by block, so that later joins with the replies leave the texts where they are.
    tasks = max(total // (8 * BLOCK_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return stored_buckets(docs.mapInArrow(fill, schema), min(tasks, TABLE_BUCKETS), "block", "text-blocks")


def _each_block(blocks: DataFrame, step: Callable, schema: StructType | str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                replies = {c: {a["bucket"]: a["tied"] for a in batch.column(c)[i].as_py() or []} for c in batch.schema.names[2:]}
                yield from step(batch.column("block")[i].as_py(), batch.column("docs").slice(i, 1).flatten(), replies)

    return blocks.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` without the bytes that a repeated string of ``length`` bytes covers.

    Texts are compared as UTF-8 bytes, NULL as empty, and no match crosses
    documents. A string repeats when it also starts anywhere else, in the same
    document too; all its places are removed, and overlaps count. Every row comes
    back, also repeated ones, with its columns and

    * ``text``: what is left, without characters that a cut has split,
    * ``kept``: the remaining bytes as they are,
    * ``n_bytes`` of the input, and ``removed``: the maximal removed runs as
      ``start`` and ``end`` byte.

    Columns of ``docs`` with those names are replaced. ``length`` must be more than
    PERIOD + 8. Two different strings share a 64-bit fingerprint with a chance of
    about n * n / 2**65 for n sorted suffixes. The result reads tables stored on the way;
    :func:`tracelake.llm.staging.only_result` removes them. A task needs about 20 bytes of
    memory per byte of its longest text.
    """
    docs = docs.drop("kept", "n_bytes", "removed")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = _text_blocks(docs, total)
    marks = int(total * MARKED.mean()) // BUCKET_KEYS + 1
    buckets = {"marks": marks, "long_marks": marks, "suffixes": total // BUCKET_KEYS + 1}
    asked = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("twice", pa.binary())])

    def sorted_ties(blocks: DataFrame, step: str) -> DataFrame:
        """``blocks`` with the replies to the keys of one more step."""

        def requests(block: int, docs: pa.StructArray, replies: dict) -> Iterator[pa.RecordBatch]:
            texts = Block(docs, length, buckets)
            rows = [(block, *r) for r in (getattr(texts, step)(replies) if replies else texts.marks()).requests()]
            for i in range(0, len(rows), 256):
                columns = zip(*rows[i:i + 256], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, asked, strict=True)], schema=asked)

        kind = np.uint32 if step == "marks" else np.uint64
        ties = (_each_block(blocks, requests, "block bigint, bucket bigint, keys binary, twice binary")
                .repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(lambda batches: _sort_buckets(batches, kind), "block bigint, bucket bigint, tied binary"))
        replies = stored(ties.groupBy("block").agg(F.collect_list(F.struct("bucket", "tied")).alias(step)), f"{step}-ties")
        return blocks.join(replies, "block", "left")

    schema = StructType([*docs.schema, StructField("kept", BinaryType()), StructField("n_bytes", LongType()),
                         StructField("removed", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])))])

    def cut(block: int, docs: pa.StructArray, replies: dict) -> Iterator[pa.RecordBatch]:
        texts = Block(docs, length, buckets)
        gone = texts.repeated(replies)
        kept, sizes, runs = [], [], []
        for start, end in zip(np.r_[0, texts.ends[:-1]].tolist(), texts.ends.tolist(), strict=True):
            own = gone[start:end]
            turns = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8)))
            runs.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            kept.append(texts.data[start:end][~own].tobytes())
            sizes.append(end - start)
        left = [k.decode("utf-8", "ignore") for k in kept]
        columns = [pa.array(left, pa.string()) if f.name == "text" else docs.field(f.name) for f in docs.type]
        more = [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
        yield pa.RecordBatch.from_arrays([*columns, *more], names=[*(f.name for f in docs.type), "kept", "n_bytes", "removed"])

    for step in buckets:
        blocks = sorted_ties(blocks, step)
    return _each_block(blocks, cut, schema)
