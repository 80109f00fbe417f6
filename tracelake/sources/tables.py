"""Reading stored tables and registering them for ad-hoc SQL."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tracelake import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a folder or a single Parquet file."""
    base = f"{root.rstrip('/')}/{name}"
    local = _local(base)
    if local is not None and (os.path.exists(local + ".parquet") or not os.path.exists(local)):
        return base + ".parquet"
    return base


def _local(path: str) -> str | None:
    """The local file system form of a path, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    return None if "://" in path else path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def read_store(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Scan a store written by this library with its fixed schema.

    An empty or missing store yields an empty DataFrame of the right schema
    rather than failing schema inference.
    """
    schema = schemas.struct_of(ddl)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
