"""A date- or month-partitioned Parquet store written by this process.

The store remembers every partition folder it wrote. Upkeep that removes or
replaces files (retention, compaction) only ever touches folders recorded
here, so a job never deletes data it did not create in the same run.
File-system calls go through Hadoop's FileSystem API, so the same code
works on local disks and cluster storage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.sources.tables import read_store


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of partition ``column`` present under ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


@dataclass
class OwnedStore:
    """One table written by this run: path, schema, time column and layout."""
    spark: SparkSession
    path: str
    ddl: str
    time_col: str
    granularity: str = "day"
    sort_cols: tuple = ()
    written: set = field(default_factory=set)

    @property
    def part_col(self) -> str:
        return "date" if self.granularity == "day" else "month"

    def part_expr(self, df: DataFrame):
        day = F.to_date(F.col(self.time_col))
        return day if self.granularity == "day" else F.trunc(day, "month")

    def write(self, df: DataFrame, files_per_partition: int | None = None) -> None:
        """Write rows (replacing the partitions they fall in) and record them.

        The partitions are noted while the rows pass by, so the input is computed once.
        """
        seen = Observation()
        out = df.withColumn(self.part_col, self.part_expr(df))
        out = out.observe(seen, F.collect_set(F.col(self.part_col).cast("string")).alias("partitions"))
        if files_per_partition:
            out = out.repartitionByRange(files_per_partition, self.part_col, *self.sort_cols)
        if self.sort_cols:
            out = out.sortWithinPartitions(self.part_col, *self.sort_cols)
        writer = (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .option("compression", "zstd"))
        if "trace_id" in df.columns:
            writer = writer.option("parquet.bloom.filter.enabled#trace_id", "true")
        writer.partitionBy(self.part_col).parquet(self.path)
        self.written.update(seen.get["partitions"])

    def read(self) -> DataFrame:
        df = read_store(self.spark, self.path, f"{self.ddl}, {self.part_col} date")
        return df.select(*schemas.column_names(self.ddl))

    def read_partition(self, value: str) -> DataFrame:
        return self.read_with_partition().where(F.col(self.part_col) == F.lit(value)) \
            .select(*schemas.column_names(self.ddl))

    def read_with_partition(self) -> DataFrame:
        return read_store(self.spark, self.path, f"{self.ddl}, {self.part_col} date")

    def partition_folder(self, value: str) -> str:
        return f"{self.path.rstrip('/')}/{self.part_col}={value}"

    def _owned(self, value: str) -> str:
        if value not in self.written:
            raise PermissionError(f"partition {value} of {self.path} was not written by this run")
        return self.partition_folder(value)

    def drop_partition(self, value: str) -> None:
        """Remove a whole partition this run wrote."""
        folder = self._owned(value)
        fs, hpath = _fs(self.spark, folder)
        fs.delete(hpath, True)
        self.written.discard(value)

    def replace_partition(self, value: str, rows: DataFrame, files: int) -> None:
        """Write ``rows`` as the new content of a partition: first to a staging
        folder beside the store, then swap it in with two renames."""
        folder = self._owned(value)
        staging = f"{self.path.rstrip('/')}/_staging_{self.part_col}={value}"
        out = rows.repartitionByRange(files, *self.sort_cols) if self.sort_cols \
            else rows.repartition(files)
        if self.sort_cols:
            out = out.sortWithinPartitions(*self.sort_cols)
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        if "trace_id" in rows.columns:
            writer = writer.option("parquet.bloom.filter.enabled#trace_id", "true")
        writer.parquet(staging)
        fs, old = _fs(self.spark, folder)
        jvm = self.spark.sparkContext._jvm
        retired = jvm.org.apache.hadoop.fs.Path(
            f"{self.path.rstrip('/')}/_retired_{self.part_col}={value}")
        if not fs.rename(old, retired):
            raise OSError(f"could not set {folder} aside; its rows are unchanged")
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), old):
            restored = fs.rename(retired, old)
            raise OSError(f"could not put the new rows in {folder}; the old ones are in "
                          f"{folder if restored else retired.toString()}")
        fs.delete(retired, True)
