"""Compaction of a closed partition into a few sorted files.

The partition is read, partial rollup rows of one key are merged (rollup
tables only), range-partitioned into ``files`` tasks on the table's sort key
and written to a staging folder that is then swapped in, so readers see
either the old or the new files of the partition, never a mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tracelake.plans.store import OwnedStore


def compact_partition(store: OwnedStore, value: str, files: int = 4,
                      merge: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rewrite partition ``value`` of ``store`` as at most ``files`` sorted
    files; ``merge`` folds rollup partials into one row per key first."""
    rows = store.read_partition(value)
    if merge is not None:
        rows = merge(rows)
    store.replace_partition(value, rows.select(*store.read().columns), files)
    return store.read_partition(value)
