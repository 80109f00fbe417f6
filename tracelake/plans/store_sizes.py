"""Disk size, rows and compression of Parquet tables, from the footers of their files."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOTER = "path string, rows long, bytes_on_disk long, compressed_bytes long, uncompressed_bytes long"


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for path in batch["path"]:
            files, name = pyarrow.fs.FileSystem.from_uri(path)
            with files.open_input_file(name) as file:
                footer, size = pq.read_metadata(file), file.size()
            columns = [footer.row_group(g).column(c) for g in range(footer.num_row_groups) for c in range(footer.num_columns)]
            found.append((path, footer.num_rows, size, sum(c.total_compressed_size for c in columns),
                          sum(c.total_uncompressed_size for c in columns)))
        yield pd.DataFrame(found, columns=["path", "rows", "bytes_on_disk", "compressed_bytes", "uncompressed_bytes"])


def file_sizes(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows and sizes of Parquet files given by URI; tasks read only the footers."""
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    return files.repartition(min(len(paths) // 64 + 1, 1000)).mapInPandas(_footers, FOOTER)


def partition_sizes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and partition that holds rows. Each table is a scan of a store
    partitioned by ``date`` or ``month``; only files present when it was made count."""
    paths = {path: name for name, table in tables.items() for path in table.inputFiles()}
    names = spark.createDataFrame(list(paths.items()), "path string, table_name string")
    day = F.regexp_replace(F.regexp_extract("path", "/date=([0-9-]+)/", 1), "-", "")
    month = F.substring(F.regexp_replace(F.regexp_extract("path", "/month=([0-9-]+)/", 1), "-", ""), 1, 6)
    sizes = file_sizes(spark, list(paths)).join(names, "path").where("rows > 0")
    totals = sizes.groupBy("table_name", F.concat(day, month).alias("partition")).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
        *[F.sum(c).alias(c) for c in ("bytes_on_disk", "compressed_bytes", "uncompressed_bytes")])
    return totals.withColumn("ratio", F.bround(F.col("uncompressed_bytes") / F.col("compressed_bytes"), 2))
