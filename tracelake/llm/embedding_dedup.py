"""Near-duplicate vectors by Euclidean p-stable hashing, confirmed by exact cosine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.graph import components
from tracelake.llm.p_stable import is_usable, projections, usual_dimension
from tracelake.llm.runs import block_pairs, group_runs, matrix
from tracelake.llm.staging import stored

TABLES = 30
PER_TABLE = 12
WIDTH = 1.5
BLOCK = 1024
BUCKET = ["label", "t", "cell", "lo", "hi"]


def _bucket_keys(rows: DataFrame, dimension: int) -> DataFrame:
    """Add ``keys``: one 64-bit cell number per table for each unit vector."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, offsets = projections(dimension, TABLES, PER_TABLE, WIDTH, seed=7)
        mix = np.random.default_rng(8).integers(1, 1 << 62, PER_TABLE, dtype=np.int64) | 1
        for batch in batches:
            x = matrix(batch.column("v")) if batch.num_rows else np.zeros((0, dimension))
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            cells = np.floor(x @ directions + offsets).astype(np.int64).reshape(len(x), TABLES, PER_TABLE)
            with np.errstate(over="ignore"):
                hashed = (cells * mix).sum(axis=2)
            lists = pa.ListArray.from_arrays(np.arange(0, hashed.size + 1, TABLES, dtype=np.int32), hashed.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(keys, f"{fields}, keys array<bigint>")


def _compare(threshold: float):
    """Links within one bucket, or between two blocks of a large one."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_runs(batches, BUCKET):
            if group.num_rows < 2:
                continue
            block = group["block"].to_numpy()
            x, keys = matrix(group["v"]), matrix(group["keys"], np.int64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
            lo, hi = group["lo"][0].as_py(), group["hi"][0].as_py()
            left, right = np.flatnonzero(block == lo), np.flatnonzero(block == hi)
            near = x[left] @ x[right].T >= threshold
            if lo == hi:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            fresh = near.copy()  # not met in an earlier table, so each link counts once
            for t in range(group["t"][0].as_py()):
                fresh &= keys[left, t][:, None] != keys[right, t]
            smallest = np.where(near, ids[right], ids[left][:, None]).min(axis=1)
            a, b = ids[left], np.minimum(smallest, ids[left])
            n = fresh @ copies[right]
            if lo != hi:
                other = np.where(near.T, ids[left], ids[right][:, None]).min(axis=1)
                a, b = np.concatenate([a, ids[right]]), np.concatenate([b, np.minimum(other, ids[right])])
                n = np.concatenate([n, fresh.T @ copies[left]])
            keep = (n > 0) | (a != b)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep]), pa.array(n[keep].astype(np.int64))],
                                             names=["a", "b", "n"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Two vectors link when their labels are equal and not NULL and their
    cosine, in double precision, is at least ``threshold``. Vectors that are NULL,
    zero, of an unusual length, or hold NULL or non-finite components link with
    nothing. Repeated rows count as copies of one another.

    Equal vectors are compared once, with their number. Buckets larger than BLOCK
    are split, and every pair of blocks is its own group of rows. At a cosine of
    0.98 the tables together miss about 1 link in 5,000, closer ones less.
    """
    dimension = usual_dimension(vectors, "embedding")
    usable = is_usable(F.col("embedding")) & (F.size("embedding") == dimension) & F.col("label").isNotNull()
    content = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit("second"), "embedding").alias("h2")]
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("v"), *content)
    distinct = rows.where("v is not null").groupBy("label", "h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    hashed = stored(_bucket_keys(distinct, dimension), "vector-keys")
    cells = hashed.select("id", "label", F.posexplode("keys").alias("t", "cell"))
    shared = cells.groupBy("label", "t", "cell").agg(F.count("*").alias("n")).where("n > 1")
    members = block_pairs(cells, shared, ["label", "t", "cell"], BLOCK).drop("label")
    found = stored(members.join(hashed, "id").select(*BUCKET, "block", "id", "copies", "v", "keys")
                   .repartition(*BUCKET).sortWithinPartitions(*BUCKET)
                   .mapInArrow(_compare(threshold), "a bigint, b bigint, n bigint"), "vector-links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "id")
    known = (hashed.select("id", "label", "h1", "h2", "copies").join(links, "id", "left").join(groups, "id", "left")
             .select("label", "h1", "h2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    answers = (rows.where("v is not null").select("vec_id", "label", "h1", "h2").join(known, ["label", "h1", "h2"])
               .select("vec_id", "n_links", "component_id"))
    alone = rows.where("v is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return answers.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
