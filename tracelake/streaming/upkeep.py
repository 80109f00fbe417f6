"""Upkeep of the lasting stores that ingest writes, while receivers keep writing.

Ingest leaves a folder per day, stream and micro-batch. :func:`maintain` writes the rows
that have not expired as a few sorted files per day and then publishes which batches these
cover (:mod:`tracelake.streaming.merged_files`). Readers take a day from its merged files
plus every batch not covered, so they see each row exactly once at any time, and a batch
that is repeated later adds nothing.

Nothing is deleted: a query that started before may still read the old files.
:func:`superseded_folders` lists what no new query reads, for the storage's own clean-up.
Run one upkeep of a store at a time.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.functions.timeutil import ts_lit
from tracelake.sources.tables import read_store
from tracelake.streaming.ingest import PART_BITS, write_batch
from tracelake.streaming.merged_files import MERGED, is_current, is_marked, publish, read_state, writers_of_parts

FOLDER = re.compile(r"/date=([^/]*)/writer=([^/]*)/batch=(\d+)/")


def _folders(df: DataFrame) -> set[tuple[str, str, int]]:
    """The (date, writer, batch) folders in the file listing that ``df`` was created with."""
    found = {FOLDER.search(f).groups() for f in df.inputFiles()}
    return {("" if date.startswith("__") else date, writer, int(batch)) for date, writer, batch in found}


def maintain(spark: SparkSession, root: str, store: str, now: dt.datetime, ttl: str, files: int = 4) -> DataFrame:
    """Expire the rows of one store (such as ``spans``) that are older than ``ttl`` at
    ``now``, and rewrite every changed UTC day as at most ``files`` files.

    Returns rows before and after, and data files after, per day that held rows. A folder
    without ingest's mark is refused. A second run at the same ``now`` changes nothing.
    """
    if not is_marked(spark, root):
        raise PermissionError(f"{root} is not a store that ingest has written")
    path = f"{root.rstrip('/')}/{store}"
    ddl, time_col, sort_cols = schemas.STORES[store]
    partitioned = f"{ddl}, date date, writer string, batch bigint"
    state = read_state(spark, path)
    # A stream's batches end one after another: all before the newest seen here are complete in the second listing.
    newest = {}
    for _, writer, batch in _folders(read_store(spark, path, partitioned)):
        if not writer.startswith(MERGED):
            newest[writer] = max(batch, newest.get(writer, 0))
    # The parts of one micro-batch appear in any order: of the newest one, only the folders that are there are covered.
    in_parts = writers_of_parts(spark, root)
    first = {w: b >> PART_BITS << PART_BITS if w in in_parts else b for w, b in newest.items()}
    listed = read_store(spark, path, partitioned)
    done = state["done"] | {w: max(b - 1, state["done"].get(w, -1)) for w, b in first.items()}
    partly = {tuple(p) for p in state["partly"]} | {
        f for f in _folders(listed) if f[1] in first and first[f[1]] <= f[2] <= newest[f[1]]}
    covered = {"merged": state["merged"], "done": done, "partly": sorted(p for p in partly if p[2] > done[p[1]])}
    gone = F.coalesce(F.col(time_col) + F.expr(f"INTERVAL {ttl}") <= ts_lit(now), F.lit(False))
    rows = listed.where(is_current(state) & (F.col("writer").startswith(MERGED) | ~is_current(covered)))
    day = F.coalesce(F.col("date").cast("string"), F.lit(""))
    days = {r.day: r for r in rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("before"), F.count_if(gone).alias("gone"),
        F.count_if(~F.col("writer").startswith(MERGED)).alias("fresh")).collect()}
    changed = [d for d, r in days.items() if r.gone or r.fresh]
    if changed:
        name = f"{MERGED}{uuid.uuid4().hex[:12]}"
        kept = rows.where(day.isin(changed) & ~gone)
        part = F.pmod(F.xxhash64(*sort_cols), F.lit(files))
        # Each day and part goes to one task, which writes one file for it.
        out = kept.withColumn("_part", part).repartition(len(changed) * files, "date", "_part").drop("_part")
        write_batch(out.drop("date", "writer", "batch"), path, 0, time_col, sort_cols, writer=name)
        left = {d: w for d, w in state["merged"].items() if d not in changed}
        covered["merged"] = left | {d: name for d in changed if days[d].gone < days[d].before}
        publish(spark, path, covered)
        state = covered
    after = read_store(spark, path, partitioned).where(is_current(state)).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows_after"), F.count_distinct("_metadata.file_path").alias("files_after"))
    before = spark.createDataFrame([(d, r.before) for d, r in days.items()], "day string, rows_before long")
    zero = F.lit(0).cast("long")
    return before.join(after, "day", "left").select(
        F.when(F.col("day") != "", F.col("day")).cast("date").alias("date"), "rows_before",
        F.coalesce("rows_after", zero).alias("rows_after"), F.coalesce("files_after", zero).alias("files_after"))


def superseded_folders(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Folders of one store that new queries no longer read, for the storage's own clean-up."""
    path = f"{root.rstrip('/')}/{store}"
    listed = read_store(spark, path, "date date, writer string, batch bigint")
    return (listed.where(~is_current(read_state(spark, path)))
            .select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).distinct())
