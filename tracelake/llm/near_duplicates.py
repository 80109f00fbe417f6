"""Near-duplicate documents by SetSketch registers.

Each register holds the smallest of many hash values, on an exponential scale and
cut to 16 bits (Ertl, "SetSketch", 2021). Similar sets agree in many registers:
bands of registers find candidates, the joint likelihood of the registers drops
those that are surely too different, and the rest is compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.graph import components
from tracelake.llm.runs import block_pairs, group_runs
from tracelake.llm.shingles import mix, shingle_set
from tracelake.llm.staging import stored

BANDS = 25
PER_BAND = 5
REGISTERS = BANDS * PER_BAND
BASE = 1.001
RATE = 20.0
#: A pair is dropped when its registers are e**14 times likelier for a lower similarity than for any that links.
SURE = 14.0
BLOCK = 256
BUCKET = ["band", "key", "lo", "hi"]
_MULTIPLIERS = np.random.default_rng(21).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set; the register-wise maximum of two sets is that of their union."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        smallest = np.minimum(smallest, (shingles[i:i + 1024, None] * _MULTIPLIERS).min(axis=0))
    exponential = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0 ** 64)
    return np.clip(np.floor(1 - np.log(exponential / RATE) / np.log(BASE)), 0, 65535).astype(np.uint16)


def may_link(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the registers allow a Jaccard similarity of ``similarity`` or more.

    ``above`` and ``below`` count the registers in which the first set is larger or
    smaller; sizes of both sets are known exactly.
    """
    share = n_a / (n_a + n_b)
    most = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    best = np.full(above.shape, -np.inf)
    linked = np.full(above.shape, -np.inf)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    for j in np.linspace(0, 1, 41):
        jaccard = np.minimum(j, most)
        up, down = chance(share - (1 - share) * jaccard), chance(1 - share - share * jaccard)
        same = np.maximum(1 - up - down, 1e-9)
        fit = above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(same)
        best = np.maximum(best, fit)
        if j >= similarity - 1e-9:
            linked = np.maximum(linked, np.where(most >= similarity, fit, -np.inf))
    return linked >= best - SURE


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size ``n``, 128-bit identity ``f1``, ``f2`` of the set and its registers."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, f1, f2, regs = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                n.append(len(shingles))
                f1.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                f2.append(int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                regs.append(registers(shingles).tobytes() if len(shingles) > 1 else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(f1, pa.int64()), pa.array(f2, pa.int64()), pa.array(regs, pa.binary())],
                names=["doc_id", "n", "f1", "f2", "registers"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, n bigint, f1 bigint, f2 bigint, registers binary")


def _as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _plausible(similarity: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _as_matrix(batch.column("ra")), _as_matrix(batch.column("rb"))
            n_a, n_b = (np.asarray(batch.column(c)).astype(float) for c in ("na", "nb"))
            ok = may_link((a > b).sum(axis=1), (a < b).sum(axis=1), n_a, n_b, similarity)
            yield batch.select(["a", "b"]).filter(pa.array(ok))

    return keep


def _undecided(similarity: float):
    """Rows of a bucket, or of two blocks of it, that may link with one of another component.

    A pair counts in the first band that it shares, so it is not looked at again.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_runs(batches, BUCKET):
            block, ids, component = (group[c].to_numpy() for c in ("block", "id", "component"))
            n, regs = group["n"].to_numpy().astype(float), _as_matrix(group["registers"])
            left = np.flatnonzero(block == group["lo"][0].as_py())
            right = np.flatnonzero(block == group["hi"][0].as_py())
            i, j = np.nonzero(component[left][:, None] != component[right])
            i, j = left[i], right[j]
            wanted = np.zeros(len(ids), bool)
            for start in range(0, len(i), 1 << 15):
                a, b = i[start:start + (1 << 15)], j[start:start + (1 << 15)]
                same = (regs[a] == regs[b]).reshape(len(a), BANDS, PER_BAND).all(axis=2)
                first = same.argmax(axis=1) == group["band"][0].as_py()
                a, b = a[first], b[first]
                ok = may_link((regs[a] > regs[b]).sum(axis=1), (regs[a] < regs[b]).sum(axis=1), n[a], n[b], similarity)
                wanted[a[ok]] = wanted[b[ok]] = True
            if wanted.any():
                yield from group.select([*BUCKET, "id", "component"]).filter(pa.array(wanted)).combine_chunks().to_batches()

    return rows


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of elements that each two sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        lo, hi = np.searchsorted(element, [first, first + 4096])
        has = np.zeros((n, 4096), np.float32)
        has[owner[lo:hi], element[lo:hi] - first] = 1
        common += has @ has.T
    return common


def _group_links(percent: int):
    """Exact links between components within a group, as each row's tie to the smallest row it reaches."""

    def ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_runs(batches, BUCKET):
            ids, component = group["id"].to_numpy(), group["component"].to_numpy()
            sets = [shingle_set(t.as_py()) for t in group["text"]]
            sizes, common = np.array([len(s) for s in sets]), _common(sets)
            linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (component[:, None] != component)
            smallest, before = ids, None
            while before is None or (smallest != before).any():
                before = smallest
                smallest = np.minimum(before, np.where(linked, before, np.iinfo(np.int64).max).min(axis=1))
            tied = smallest != ids
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(smallest[tied]), pa.array(ids[tied])], names=["a", "b"])

    return ties


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            ok = []
            for a, left, right in zip(batch.column("a").to_pylist(), batch.column("left"), batch.column("right"), strict=True):
                if a != last:
                    last, first = a, shingle_set(left.as_py())
                second = shingle_set(right.as_py())
                common = len(np.intersect1d(first, second, assume_unique=True))
                ok.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .select("a", "b", "left", "right").mapInArrow(confirm, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    five-word shingles; ``component_id`` is the smallest ``doc_id`` reachable by
    links, and ``kept`` marks that document. A text of fewer than five words is one
    shingle. Texts without words, NULL or empty, link with nothing. Rows that share
    a ``doc_id`` are taken for copies when their texts agree. Other columns are
    ignored.

    Equal sets are compared once. Each bucket first ties its members to its first
    one, which joins most large groups with one comparison per document. Then only
    pairs that still lie in different components are looked at, all of them, in
    blocks; so no group is expanded into all its pairs and no link is lost.
    Bands miss a pair at 0.85 about once in two million times.
    """
    similarity = percent / 100
    signed = stored(_signatures(docs), "signatures")
    distinct = stored(signed.where("n > 0 and doc_id is not null").groupBy("f1", "f2", "n").agg(
        F.min("doc_id").alias("id"), F.first("registers").alias("registers")), "distinct-sets")
    sketched = distinct.where("registers is not null").select("id", "n", "registers")
    width = 2 * PER_BAND
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(F.substring(F.col("registers"), i * width + 1, F.lit(width))))
    bands = stored(sketched.select("id", F.posexplode(keys).alias("band", "key")), "bands")

    shared = bands.groupBy("band", "key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    stars = (bands.join(shared.drop("n"), ["band", "key"]).where("id != first")
             .select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    left = sketched.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("registers").alias("ra"))
    right = sketched.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("registers").alias("rb"))
    likely = stored(stars.join(right, "b").join(left, "a").select("a", "b", "na", "nb", "ra", "rb")
                    .mapInArrow(_plausible(similarity), "a bigint, b bigint"), "star-pairs")
    candidates = bands.join(shared.select("band", "key"), ["band", "key"]).select("id").distinct()
    texts = stored(docs.select(F.col("doc_id").alias("id"), "text").join(candidates, "id"), "candidate-texts")
    links = stored(_linked(likely, texts, percent), "star-links")

    groups = components(links).withColumnRenamed("node", "id")
    labelled = bands.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    still_open = (labelled.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("component").alias("c1"), F.max("component").alias("c2"))
                  .where("c1 != c2").select("band", "key", "n"))
    members = block_pairs(labelled, still_open, ["band", "key"], BLOCK)
    undecided = stored(members.join(sketched, "id").select(*BUCKET, "block", "id", "component", "n", "registers")
                       .repartition(*BUCKET).sortWithinPartitions(*BUCKET)
                       .mapInArrow(_undecided(similarity), "band int, key bigint, lo int, hi int, id bigint, component bigint"), "undecided")
    more = stored(undecided.join(texts, "id").select(*BUCKET, "id", "component", "text")
                  .repartition(*BUCKET).sortWithinPartitions(*BUCKET, "id")
                  .mapInArrow(_group_links(percent), "a bigint, b bigint"), "group-links")
    if not more.isEmpty():
        groups = components(links.unionByName(more)).withColumnRenamed("node", "id")
    named = (distinct.join(groups, "id", "left")
             .select("f1", "f2", "n", F.coalesce("component", "id").alias("component_id")))
    return (signed.join(named, ["f1", "f2", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
