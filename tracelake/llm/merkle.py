"""A Merkle tree over a dataset, so that single rows can be proven against one digest.

Every row has a leaf digest. The leaves of a group, ascending by id, are joined in
runs of eight to the digest of their texts, level by level, until one is left. The
groups' digests are joined alike into the root.

Leaves are placed without sorting them. Each bucket of 2**15 ids has a bitmap of those
that occur, and a directory holds the number of ids before every bucket; an id's rank
is that number plus the set bits below its own. A leaf's rank gives its place at all
levels, so the digests of BLOCK leaves are put into an array by place and reduced by
four levels at once, then the resulting nodes likewise.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.llm.staging import stored

RUN = 8
BLOCK_LEVELS = 4
BLOCK = RUN ** BLOCK_LEVELS
BUCKET_BITS = 15
PROOF = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(*values: Column) -> Column:
    """SHA-256, as hexadecimal text, of the values in turn: '-' for NULL, else the UTF-8 length, ':' and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; it equals the true root only for the true leaf."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _levels(digests: list[bytes], single: bool) -> list[list[bytes]]:
    """All levels from ``digests`` to the node above them; ``single`` if no other nodes are beside them."""
    levels = [digests]
    while len(levels) <= BLOCK_LEVELS and not (single and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([hashlib.sha256(b"".join(below[i:i + RUN])).hexdigest().encode() for i in range(0, len(below), RUN)])
    return levels


def _slots(nodes: pa.Table) -> tuple[np.ndarray, list[list[bytes]]]:
    """Every row's place in its block, and the levels above the digests put there."""
    slot = nodes.column("rank").to_numpy() % BLOCK
    digests = [b""] * len(slot)
    for i, digest in zip(slot.tolist(), nodes.column("digest").cast(pa.binary()).to_pylist(), strict=True):
        digests[i] = digest
    return slot, _levels(digests, single=nodes.column("n")[0].as_py() <= BLOCK)


def _reduce(nodes: pa.Table) -> pa.Table:
    """The node above one block of ``nodes``."""
    first = nodes.slice(0, 1)
    top = _slots(nodes)[1][-1][0].decode()
    n = -(-first.column("n")[0].as_py() // BLOCK)
    return pa.table({"tree": first.column("tree"), "n": [n], "rank": [first.column("rank")[0].as_py() // BLOCK], "digest": [top]})


def _extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """``nodes`` of one block with the proof from each up to the top of its tree."""
    slot, levels = _slots(nodes)
    before, after, first = [], [], [0]
    for level in levels[:-1]:
        for i in range(len(level)):
            run = i - i % RUN
            before.append(b"".join(level[run:i]))
            after.append(b"".join(level[i + 1:run + RUN]))
        first.append(len(before))
    upper = above.column("proof")[0].as_py()
    before += [step["before"].encode() for step in upper]
    after += [step["after"].encode() for step in upper]
    steps = pa.StructArray.from_arrays([pa.array(c, pa.binary()).cast(pa.string()) for c in (before, after)], fields=list(_STEP))
    own = [first[k] + slot // RUN ** k for k in range(len(levels) - 1)]
    shared = [np.full(len(slot), first[-1] + k) for k in range(len(upper))]
    places = np.stack([*own, *shared], 1) if own or shared else np.zeros((len(slot), 0), np.int64)
    offsets = np.arange(len(slot) + 1, dtype=np.int32) * places.shape[1]
    proof = pa.ListArray.from_arrays(pa.array(offsets), steps.take(pa.array(places.ravel())))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, above.column(name).take(pa.array(np.zeros(len(slot), np.int64))))
    return nodes.append_column("proof", proof)


def _ranked(leaves: DataFrame, ties: str) -> DataFrame:
    """``leaves`` (tree, id, digest, row) with their ``rank`` in the tree and its number of leaves ``n``."""
    bucket = F.shiftright("id", BUCKET_BITS)

    def bitmaps(rows: DataFrame) -> DataFrame:
        bit = F.col("id").bitwiseAND((1 << BUCKET_BITS) - 1)
        maps = rows.groupBy("tree", bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"), F.count("*").alias("rows"))
        return stored(maps.withColumn("n", F.bitmap_count("bits")), "id-bitmaps")

    maps = bitmaps(leaves)
    rows, ids, buckets = maps.agg(F.sum("rows"), F.sum(F.when(F.col("bucket").isNotNull(), F.col("n"))), F.count("*")).first()
    if rows != ids or buckets > 1000 + (rows or 0) // 64:
        # NULL, repeated or thinly spread ids: number the rows in their order, so that each has an id of its own.
        order = ["tree", "id", ties, "_row"]
        unnumbered = stored(leaves.withColumn("_row", F.monotonically_increasing_id()), "rows-to-number")
        leaves = stored(unnumbered.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
                        .withColumn("id", F.monotonically_increasing_id()), "numbered-rows")
        maps = bitmaps(leaves)
    # One short row per 2**15 neighbouring ids.
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("bucket")) - F.col("n")
    directory = maps.select("tree", "bucket", before.alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("total"))

    def rank(rows: pa.Table, maps: pa.Table) -> pa.Table:
        bits = np.unpackbits(np.frombuffer(maps.column("bits")[0].as_py(), np.uint8), bitorder="little")
        below = np.cumsum(bits, dtype=np.int64) - bits + maps.column("before")[0].as_py()
        ranks = below[rows.column("id").to_numpy() & ((1 << BUCKET_BITS) - 1)]
        return (rows.drop_columns(["id", "bucket"]).append_column("rank", pa.array(ranks))
                .append_column("n", pa.array(np.full(len(ranks), maps.column("total")[0].as_py()))))

    schema = StructType([f for f in leaves.schema if f.name != "id"]).add("rank", "long").add("n", "long")
    return (leaves.withColumn("bucket", bucket).groupBy("tree", "bucket")
            .cogroup(maps.join(directory, ["tree", "bucket"]).groupBy("tree", "bucket")).applyInArrow(rank, schema))



def _grown(leaves: DataFrame, ties: str = "digest") -> list[DataFrame]:
    """The ranked leaves and, for every BLOCK_LEVELS levels above, their nodes; the last has one node per tree."""
    levels = [stored(_ranked(leaves, ties), "tree-leaves")]
    while len(levels) == 1 or (levels[-1].agg(F.max("n")).first()[0] or 1) > 1:
        nodes = levels[-1].select("tree", "n", "rank", "digest", F.floor(F.col("rank") / BLOCK).alias("block"))
        levels.append(stored(nodes.groupBy("tree", "block").applyInArrow(_reduce, "tree string, n long, rank long, digest string"), "tree-nodes"))
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with their proofs, given those of the trees' ``tops``."""
    above = tops
    for nodes in reversed(levels[:-1]):
        schema = StructType([*nodes.schema, *(above.schema[c] for c in ("subroot", "root", "proof"))])
        above = (nodes.groupBy("tree", F.floor(F.col("rank") / BLOCK)).cogroup(above.drop("row", "digest", "n").groupBy("tree", "rank"))
                 .applyInArrow(_extend, schema))
    return above


def with_proofs(rows: DataFrame, group: str, row_id: str, leaf: str) -> DataFrame:
    """``rows`` with their place in a Merkle tree over all of them.

    ``leaf`` names a column of digests (see :func:`leaf_digest`). Within each value of
    ``group``, leaves ascend by the integer ``row_id``, NULL first; rows with equal ids
    are ordered by leaf, and equal leaves count each. Groups are ordered by the bytes of
    their text, NULL first. Every row comes back with

    * ``subroot``, the digest of its group, and ``root``, that of all rows,
    * ``proof``: per level up to the root, the digests ``before`` and ``after`` the
      row's own in its run, joined. :func:`fold_proof` leads from a leaf to the root.

    Columns of these names are replaced. An empty table gives an empty result. A task
    holds up to 2**15 rows at a time, so select only columns that are needed.
    """
    rows = rows.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    levels = _grown(rows.select(tree.alias("tree"), F.col(row_id).cast("bigint").alias("id"), F.col(leaf).alias("digest"), F.struct("*").alias("row")))
    # The groups' digests are the leaves of one more tree; they have no ids and are ordered by name.
    names = levels[-1].select(F.lit("").alias("tree"), F.lit(None).cast("bigint").alias("id"), "digest", F.col("tree").alias("row"))
    summit = _grown(names, ties="row")
    root = summit[-1].select("tree", "rank", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _proven(summit, root).select(F.col("row").alias("tree"), F.lit(0).cast("bigint").alias("rank"), F.col("digest").alias("subroot"), "root", "proof")
    return _proven(levels, tops).select("row.*", "subroot", "root", "proof")
