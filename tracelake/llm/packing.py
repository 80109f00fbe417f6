"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a rest. The
rests are packed by first-fit decreasing: longest first, each into the first
sequence with room. A tournament tree over the sequences' free space finds that
sequence in logarithmic time. Documents are dealt at random, and each group of
them is packed alone, so groups need no knowledge of one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.byte_bpe import loaded

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_RESTS = 8192
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


class FirstFit:
    """Free space of up to ``n`` bins in a tournament tree: each node holds the larger child."""

    def __init__(self, n: int, capacity: int):
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.best = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin with room and return its number."""
        best, node = self.best, 1
        while node < self.leaves:
            node *= 2
            if best[node] < size:
                node += 1
        bin_number = node - self.leaves
        best[node] -= size
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return bin_number


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; equal sizes are placed in their given order."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, used = FirstFit(len(sizes), capacity), [0] * (len(sizes) + 1)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = tree.place(size)
        bins[item], offsets[item] = at, used[at]
        used[at] += size
    return bins, offsets


def pack_documents(docs: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT, group_rests: int = GROUP_RESTS) -> DataFrame:
    """One row per piece of a document, with its token ids and its place.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document's ids are those of its text (NULL: empty) and ``end_id``, so every
    row yields a piece, also an empty or repeated one. ``ids`` holds little-endian
    unsigned 32-bit numbers. ``sequence_id`` is unique, ``offset`` is gapless from
    0 within a sequence. A task keeps at most ``group_rests`` rests, each shorter
    than a sequence, so its memory does not grow with the table.

    The order within a task is fixed by the hash that dealt the documents, so a
    task that runs again packs alike.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(ranks_file)
        end = np.array([end_id], "<u4").tobytes()
        first_sequence = TaskContext.get().partitionId() << 40
        full, rests = [], []
        width = 4 * sequence_tokens

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces, strict=True)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            bins, offsets = first_fit_decreasing(np.array([r[2] for r in rests], np.int64), sequence_tokens)
            placed = [(*r, first_sequence + b, o) for r, b, o in zip(rests, bins.tolist(), offsets.tolist(), strict=True)]
            first_sequence += int(bins.max()) + 1
            rests.clear()
            for i in range(0, len(placed), 2048):
                yield rows(placed[i:i + 2048])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cut = n - n % sequence_tokens
                for start in range(0, cut, sequence_tokens):
                    full.append((doc_id, start, sequence_tokens, ids[4 * start:4 * start + width], n, first_sequence, 0))
                    first_sequence += 1
                    if len(full) >= 1024:
                        yield rows(full)
                        full.clear()
                if cut < n:
                    rests.append((doc_id, cut, n - cut, ids[4 * cut:], n))
                if len(rests) >= group_rests:
                    yield from packed()
        if full:
            yield rows(full)
        if rests:
            yield from packed()

    dealt = F.xxhash64(F.lit("packing group"), "doc_id", "text")
    return (docs.select("doc_id", "text", dealt.alias("_dealt")).repartition("_dealt")
            .sortWithinPartitions("_dealt", "doc_id").select("doc_id", "text")
            .mapInArrow(pack, PIECE_SCHEMA))
