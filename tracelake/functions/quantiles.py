"""Exact, interpolating percentiles per group that scale to skewed groups.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
aggregation buffer. That is fine for ordinary groups, but a service holding a
third of all spans would have to fit in one task's memory.

:func:`aggregate_with_percentiles` therefore range-partitions the rows on
(group, value), which splits a hot group over many tasks. The global rank of
every row follows from per-partition counts, and only the rows at the two ranks
around ``p * (n - 1)`` are read back. Memory per task stays bounded by the range
partition size, whatever the group sizes, and the other aggregates are computed
from the same stored rows.

The interpolation is the one of ``percentile``/``quantile_cont``: position
``p * (n - 1)``, linear between the two nearest ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.session import checkpoint_root


def _sorted_rows(df: DataFrame, group_cols: list[str], value_col: str,
                 num_partitions: int | None) -> DataFrame:
    """``df`` with its value as double ``_v``, range-partitioned and sorted by
    (group, value), stored in the shared checkpoint folder so that partition
    ids and row positions stay the same in every pass."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.withColumn("_v", F.col(value_col).cast("double"))
            .repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in group_cols], F.col("_v"))
            .sortWithinPartitions(*group_cols, "_v").checkpoint(eager=True))


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      probs: dict[str, float], num_partitions: int | None = None) -> DataFrame:
    """One row per group with one double column per entry of ``probs``.

    NULL values are ignored; a group whose values are all NULL gets no row.
    """
    values = df.select(*group_cols, value_col).where(F.col(value_col).isNotNull())
    return _percentiles(_sorted_rows(values, group_cols, value_col, num_partitions), group_cols, probs)


def _percentiles(ordered: DataFrame, group_cols: list[str], probs: dict[str, float]) -> DataFrame:
    """Read the rows at the wanted ranks back from :func:`_sorted_rows`."""
    g = list(group_cols)
    located = (ordered.select(*g, "_v").where(F.col("_v").isNotNull())
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))

    # (group, partition) cells: first row id and row count, then each cell's
    # offset inside its group; a group spans at most a few cells unless hot.
    cells = located.groupBy(*g, "_pid").agg(F.min("_mid").alias("_m0"),
                                             F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*g)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
             .withColumn("_n", F.sum("_c").over(by_group)))

    names = list(probs)
    wanted = []
    for i, name in enumerate(names):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(probs[name]))
        for side, rank in ((0, F.floor(pos)), (1, F.ceil(pos))):
            wanted.append(F.struct(F.lit(i).alias("_i"), F.lit(side).alias("_side"),
                                   rank.cast("long").alias("_r"), pos.alias("_pos")))
    targets = (cells.select(*g, "_m0", "_c", "_off", F.explode(F.array(*wanted)).alias("_t"))
               .select(*g, "_m0", "_c", "_off", "_t.*")
               .where((F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_c")))
               .select(*g, "_i", "_side", "_pos",
                       (F.col("_m0") + F.col("_r") - F.col("_off")).alias("_mid")))

    picked = located.select("_mid", "_v").join(targets, "_mid")
    per_prob = (picked.groupBy(*g, "_i")
                .agg(F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
                     F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"),
                     F.max("_pos").alias("_pos"))
                .withColumn("_val", F.when(
                    F.floor("_pos") == F.ceil("_pos"), F.col("_lo"))
                    .otherwise((F.ceil("_pos") - F.col("_pos")) * F.col("_lo")
                               + (F.col("_pos") - F.floor("_pos")) * F.col("_hi"))))
    return per_prob.groupBy(*g).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_val"))).alias(name)
          for i, name in enumerate(names)])


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str],
                 how: str = "left") -> DataFrame:
    """Join two per-group results on their key columns, NULL keys matching."""
    r = right.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_rk_{i}"]) for i, k in enumerate(keys)]
    out = left.join(r, cond, how)
    return out.drop(*[f"_rk_{i}" for i in range(len(keys))])


def aggregate_with_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                               probs: dict[str, float], aggs: list[Column],
                               num_partitions: int | None = None) -> DataFrame:
    """``df.groupBy(group_cols).agg(*aggs)`` plus one exact percentile column
    per entry of ``probs``, alike for groups of any size (see module notes).

    ``df`` is evaluated once and stored with all its columns, so select only
    those that the aggregates need. A group whose values are all NULL has NULL
    percentiles.
    """
    ordered = _sorted_rows(df, group_cols, value_col, num_partitions)
    return join_on_keys(ordered.groupBy(*group_cols).agg(*aggs),
                        _percentiles(ordered, group_cols, probs), group_cols)
