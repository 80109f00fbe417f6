"""Storage and operation-log reports over the store's part listing and its
operation log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import readable_quantity, readable_size


def storage_by_table(parts: DataFrame, database: str = "telemetry") -> DataFrame:
    """Disk size and rows of each table from its active parts, raw and readable."""
    active = parts.where((F.col("database") == F.lit(database)) & F.col("active"))
    return (active.groupBy("table").agg(F.sum("bytes_on_disk").alias("size_bytes"),
                                        F.sum("rows").alias("rows"))
            .select("table", "size_bytes", readable_size("size_bytes").alias("size"), "rows",
                    readable_quantity("rows").alias("rows_readable"))
            .orderBy(F.desc("size_bytes"), "table"))


def storage_by_partition(parts: DataFrame, database: str = "telemetry",
                         table: str = "spans") -> DataFrame:
    """Disk size and rows per partition of one table (active or not), newest first."""
    rows = parts.where((F.col("database") == F.lit(database)) & (F.col("table") == F.lit(table)))
    return (rows.groupBy("partition").agg(F.sum("bytes_on_disk").alias("size_bytes"),
                                          F.sum("rows").alias("rows"))
            .select("partition", "size_bytes", readable_size("size_bytes").alias("size"), "rows")
            .orderBy(F.desc("partition")))


def compression_ratio(parts: DataFrame, database: str = "telemetry") -> DataFrame:
    """Uncompressed over compressed bytes of each table's active parts, two
    decimals with halves to even; NULL when nothing is compressed."""
    active = parts.where((F.col("database") == F.lit(database)) & F.col("active"))
    agg = active.groupBy("table").agg(
        F.sum("data_uncompressed_bytes").alias("_u"), F.sum("data_compressed_bytes").alias("_c"))
    return agg.select("table", F.when(F.col("_c") == 0, F.lit(None)).otherwise(
        F.bround(F.col("_u").cast("double") / F.col("_c"), 2)).alias("ratio"))


def slow_queries(query_log: DataFrame, min_ms: int = 1000, k: int = 10) -> DataFrame:
    """The k most recent operations slower than ``min_ms``."""
    return (query_log.where(F.col("query_duration_ms") > F.lit(int(min_ms)))
            .orderBy(F.desc("query_start_time"), F.asc("query_id"), F.asc("event_time"))
            .limit(k)
            .select("query_start_time", "query_id", "query", "query_duration_ms"))


def slow_inserts(query_log: DataFrame, prefix: str = "INSERT", k: int = 10) -> DataFrame:
    """The k most recent finished operations whose text starts with ``prefix``
    (case-sensitive, no trimming)."""
    return (query_log.where((F.col("type") == "QueryFinish")
                            & F.col("query").startswith(prefix))
            .orderBy(F.desc("query_start_time"), F.asc("query_id"))
            .limit(k)
            .select("query_start_time", "query_id", "query", "query_duration_ms",
                    "written_rows"))
