"""Nearest neighbours by multiprobe p-stable hashing.

Every vector lies in one cell per hash table. A query looks into its own cell and
into those next to it, in the order of their estimated chance to hold a near
vector, and the candidates of all tables are ranked by their exact inner product.
The likeliest cells are ranked first: what they hold sets the score that a row of
any later cell must reach, so few rows leave each task however many there are.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.p_stable import is_usable, projections, usual_dimension
from tracelake.llm.runs import matrix
from tracelake.llm.staging import stored

TABLES = 3
PER_TABLE = 5
WIDTH = 2.0
PROBES = 45
#: Cells of the first table that are visited first, to learn how good a match must be.
FIRST_PROBES = 5
LOWEST, CELLS = -2, 4
BLOCK = 4096
BUCKET = ["t", "cell", "block"]
HELD_ROWS = 500_000
#: Every way to step to a neighbouring cell, or not, in each direction of a table.
STEPS = np.array(list(itertools.product((-1, 0, 1), repeat=PER_TABLE)), np.int64)


def _codes(cells: np.ndarray) -> np.ndarray:
    """Cell numbers; the outermost cells reach to infinity, so a table has CELLS ** PER_TABLE at most."""
    return (np.clip(cells - LOWEST, 0, CELLS - 1) * CELLS ** np.arange(PER_TABLE)).sum(axis=-1)


def _probe_order(position: np.ndarray, probes: int) -> np.ndarray:
    """Cells to visit for each query, likeliest first; -1 fills up.

    A step costs the squared distance to the cell's border, and the chance to find
    a near vector falls exponentially with the sum of these costs.
    """
    cell = np.floor(position)
    below = position - cell
    cost = ((below ** 2) @ (STEPS == -1).T) + (((1 - below) ** 2) @ (STEPS == 1).T)
    order = np.argsort(cost, axis=1, kind="stable")[:, :4 * probes]
    codes = _codes(cell[:, None, :].astype(np.int64) + STEPS[order])
    out = np.full((len(position), probes), -1, np.int64)
    for i, row in enumerate(codes):
        unique = row[np.sort(np.unique(row, return_index=True)[1])][:probes]
        out[i, :len(unique)] = unique
    return out


def _cells(rows: DataFrame, dimension: int, longest: float, queries: bool, probes: int) -> DataFrame:
    """Rows with table ``t`` and ``cell``: the one of a vector, or those a query visits, numbered by ``step``.

    Vectors get one more coordinate that gives all the length of the longest, and
    queries a zero there: the largest inner product is then the shortest distance.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, offsets = projections(dimension + 1, TABLES, PER_TABLE, WIDTH, seed=11)
        for batch in batches:
            x = matrix(batch.column("v")) if batch.num_rows else np.zeros((0, dimension))
            norm = np.linalg.norm(x, axis=1, keepdims=True)
            rest = np.zeros_like(norm) if queries else np.sqrt(np.maximum(0, 1 - (norm / longest) ** 2))
            position = (np.hstack([x / (norm if queries else longest), rest]) @ directions + offsets).reshape(len(x), TABLES, PER_TABLE)
            if queries:
                visited = np.concatenate([_probe_order(position[:, t], probes) for t in range(TABLES)], axis=1)
            else:
                visited = _codes(np.floor(position).astype(np.int64))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * visited.shape[1], visited.ravel().astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), lists], names=["vec_id", "v", "cells"])

    each = probes if queries else 1
    cells = rows.select("vec_id", "v").mapInArrow(add, f"vec_id bigint, v {rows.schema['v'].dataType.simpleString()}, cells array<bigint>")
    return (cells.select("vec_id", "v", F.posexplode("cells").alias("at", "cell")).where("cell >= 0")
            .select("vec_id", "v", F.floor(F.col("at") / each).cast("int").alias("t"), "cell", (F.col("at") % each).alias("step")))


def _best(found: list[tuple], k: int) -> tuple:
    """The best ``k`` distinct vectors of each query: score descending, then smaller id."""
    query, vector, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    fresh = np.ones(len(query), bool)
    fresh[1:] = (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])
    query, vector, score = query[fresh], vector[fresh], score[fresh]
    starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, int)
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
    return query[rank < k], vector[rank < k], score[rank < k]


def _match(k: int):
    """Rank each block of vectors for the queries that visit it; rows come sorted, vectors first.

    Rows below a query's ``least`` score are left out.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        block: dict = {"key": None, "ids": [], "v": []}

        def batch_of(rows: tuple) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["query_id", "vec_id", "score"])

        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in [*BUCKET, "is_query"]])
            ids, v, least_of = np.asarray(batch.column("vec_id")), matrix(batch.column("v")), np.asarray(batch.column("least"))
            cuts = np.r_[0, np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1, len(ids)]
            for start, end in itertools.pairwise(cuts.tolist()):
                key, is_query = tuple(codes[:3, start].tolist()), codes[3, start]
                if key != block["key"]:
                    block = {"key": key, "ids": [], "v": []}
                if not is_query:
                    block["ids"].append(ids[start:end])
                    block["v"].append(v[start:end])
                    continue
                if not block["ids"]:
                    continue
                if len(block["ids"]) > 1:
                    block["ids"], block["v"] = [np.concatenate(block["ids"])], [np.concatenate(block["v"])]
                own, x = block["ids"][0], block["v"][0]
                for first in range(start, end, 512):
                    asked, q = ids[first:min(end, first + 512)], v[first:min(end, first + 512)]
                    score = np.where(asked[:, None] == own, -np.inf, q @ x.T)
                    least = least_of[first:first + len(q)]
                    if len(own) > k:
                        least = np.maximum(least, np.partition(score, -k, axis=1)[:, -k])
                    # Rounding may part equal products: keep all near the last place, then multiply row by row.
                    i, j = np.nonzero((score >= least[:, None] - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0))[:, None]) & np.isfinite(score))
                    rows = _best([(asked[i], own[j], (q[i] * x[j]).sum(axis=1))], k)
                    found.append(rows)
                    held += len(rows[0])
                if held > HELD_ROWS:
                    found = [_best(found, k)]
                    held = len(found[0][0])
                    if held > HELD_ROWS // 2:
                        yield batch_of(found[0])
                        found, held = [], 0
        if found:
            yield batch_of(_best(found, k))

    return match


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = PROBES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in double
    precision, ties to the smaller id. A query never finds its own id. Vectors
    that are NULL, zero, of an unusual length, or hold NULL or non-finite
    components take no part. A query that finds fewer than ``k`` rows in the
    visited cells is compared with all rows, so it gets ``k`` whenever they exist.

    Cells larger than BLOCK rows are split and every part is visited. Their sizes
    go to all tasks: a table has at most CELLS ** PER_TABLE cells.
    """
    dimension = usual_dimension(vectors, "embedding")
    usable = is_usable(F.col("embedding")) & (F.size("embedding") == dimension)
    rows, asked = (t.where(usable & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").alias("v")) for t in (vectors, queries))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    longest = rows.agg(F.max(norm)).first()[0] or 1.0
    index = stored(_cells(rows, dimension, longest, False, probes), "vector-index")
    sizes = index.groupBy("t", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    def matches(index: DataFrame, visits: DataFrame) -> DataFrame:
        both = (index.withColumns({"is_query": F.lit(0), "least": F.lit(float("-inf"))}).unionByName(visits.withColumn("is_query", F.lit(1)))
                .repartition(*BUCKET).sortWithinPartitions(*BUCKET, "is_query"))
        return both.select(*BUCKET, "is_query", "least", "vec_id", "v").mapInArrow(_match(k), "query_id bigint, vec_id bigint, score double")

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
                .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    sized = F.broadcast(sizes)
    blocks = index.join(sized, ["t", "cell"]).select("vec_id", "v", "t", "cell", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"))
    visits = _cells(asked, dimension, longest, True, probes).join(sized, ["t", "cell"]).select(
        "vec_id", "v", "t", "cell", "step", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    is_first = (F.col("t") == 0) & (F.col("step") < FIRST_PROBES)
    first = stored(ranked(matches(blocks.where("t = 0"), visits.where(is_first).drop("step").withColumn("least", F.lit(float("-inf"))))), "first-neighbours")
    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
    later = (visits.where(~is_first).join(reached, "vec_id", "left")
             .select("vec_id", "v", *BUCKET, F.coalesce("reached", F.lit(float("-inf"))).alias("least")))
    answers = stored(ranked(matches(blocks, later).unionByName(first.drop("rank"))), "neighbours")
    available = rows.count() - 1
    full = answers.groupBy("query_id").count().where(F.col("count") >= min(k, available)).select("query_id")
    short = stored(asked.join(full, asked["vec_id"] == full["query_id"], "left_anti"), "short-queries")
    if short.isEmpty():
        return answers
    parts = available // BLOCK + 1
    every = rows.select("vec_id", "v", F.lit(0).alias("t"), F.lit(0).cast("bigint").alias("cell"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("block"))
    again = short.select("vec_id", "v", F.lit(0).alias("t"), F.lit(0).cast("bigint").alias("cell"), F.lit(float("-inf")).alias("least"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1).cast("int"))).alias("block"))
    return answers.join(full, "query_id", "left_semi").unionByName(ranked(matches(every, again)))
