"""Deal rows into bounded groups and read them from sorted Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Neighbouring rows with equal integer ``keys``, one table per group.

    The rows must be sorted by ``keys``; a group may span batches and is held in
    memory, so callers bound its size.
    """
    pending: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = np.stack([np.asarray(batch.column(k)).astype(np.int64) for k in keys])
        cuts = [0, *(np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(codes[:, start].tolist())
            if pending and key != last:
                yield pa.Table.from_batches(pending)
                pending = []
            last = key
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.Table.from_batches(pending)


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type = np.float64) -> np.ndarray:
    """A list column with rows of equal length as a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([np.asarray(c.flatten()) for c in chunks]).astype(dtype)
    return flat.reshape(len(column), -1)


def block_pairs(members: DataFrame, sizes: DataFrame, bucket: list[str], block_rows: int) -> DataFrame:
    """Deal the rows of each bucket so that every two of them meet in a bounded group.

    ``sizes`` lists the wanted buckets with their row count ``n``. A bucket over
    ``block_rows`` is split into blocks by the hash of ``id``, and the groups are
    its pairs of blocks (``lo``, ``hi``); ``block`` tells a row's own.
    """
    sizes = sizes.withColumn("blocks", F.ceil(F.col("n") / block_rows).cast("int")).drop("n")
    return (members.join(sizes, bucket)
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")})
            .drop("blocks", "other"))
