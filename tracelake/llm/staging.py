"""Intermediate tables that cut lineage and survive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tracelake.session import scratch_path

#: What the innermost :func:`only_result` under way has to remove at its end.
_made: ContextVar[list[Callable[[], object]] | None] = ContextVar("made", default=None)


def _remove_later(spark: SparkSession, path: str, table: str | None = None) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    made = _made.get()
    if made is not None:
        if table:
            made.append(lambda: spark.sql(f"DROP TABLE {table}"))
        made.append(lambda: files.delete(folder, True))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    _remove_later(spark, path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_buckets(df: DataFrame, buckets: int, column: str, purpose: str) -> DataFrame:
    """Like :func:`stored`, bucketed by ``column``: joins on it leave these rows where they are."""
    spark = df.sparkSession
    table, path = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex}", scratch_path(spark, purpose)
    _remove_later(spark, path, table)
    (df.repartition(buckets, column).write.option("compression", "zstd").bucketBy(buckets, column).sortBy(column)
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def only_result(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what ``make`` returns, and remove the tables that it has stored on the way."""
    outer, made = _made.get(), []
    token = _made.set(made)
    try:
        result = make()
        _made.set(outer)
        return stored(result, purpose)
    finally:
        _made.reset(token)
        for remove in made:
            remove()
