"""Quantised random projections: near vectors share a cell more often than far ones.

A projection on a normal random direction keeps distances on average (the normal
distribution is 2-stable), and cells of equal width make a hash of it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def projections(dimension: int, tables: int, per_table: int, width: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions (dimension, tables * per_table), in cell widths, and offsets in [0, 1)."""
    random = np.random.default_rng([seed, dimension, tables, per_table])
    return random.normal(size=(dimension, tables * per_table)) / width, random.random(tables * per_table)


def is_usable(vector: Column) -> Column:
    """Not NULL, not all zero, every component present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usual_dimension(vectors: DataFrame, column: str) -> int:
    """The most frequent length of usable vectors in ``column``; 0 if there are none."""
    top = vectors.where(is_usable(F.col(column))).groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return top["n"] if top else 0
