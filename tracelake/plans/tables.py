"""Writing derived tables: rollups by month, the trace index by day.

Files are written sorted by the table's key inside each partition, so
row-group min/max statistics prune well for time-range and key lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.sources.tables import read_store

GRANULARITY = {"day": ("date", lambda c: F.to_date(c)),
               "month": ("month", lambda c: F.trunc(F.to_date(c), "month"))}


def write_table(df: DataFrame, path: str, time_col: str, granularity: str = "month",
                sort_cols: tuple[str, ...] = (), mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by the UTC day or month of ``time_col``."""
    part, expr = GRANULARITY[granularity]
    out = df.withColumn(part, expr(F.col(time_col)))
    if sort_cols:
        out = out.sortWithinPartitions(part, *sort_cols)
    (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(part).parquet(path))


def read_table_back(spark: SparkSession, path: str, ddl: str,
                    granularity: str = "month") -> DataFrame:
    part = GRANULARITY[granularity][0]
    return read_store(spark, path, f"{ddl}, {part} date").select(*schemas.column_names(ddl))


def materialize(spark: SparkSession, df: DataFrame, path: str, ddl: str, time_col: str,
                granularity: str, sort_cols: tuple[str, ...]) -> DataFrame:
    """Write a derived table and return it as stored."""
    write_table(df, path, time_col, granularity, sort_cols)
    return read_table_back(spark, path, ddl, granularity)
