"""Row normalisation and tolerant multiset comparison of Spark and DuckDB
results."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value) if abs(value) < 2 ** 53 else value
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple(sorted(((str(k), norm(v)) for k, v in value.items()),
                            key=lambda kv: (kv[0], repr(kv[1]))))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _exact_part(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def multiset_diff(got, want, limit: int = 5):
    """Rows of ``got`` without a match in ``want`` and the reverse; floats
    match within a relative 1e-9."""
    pool = defaultdict(list)
    for row in want:
        pool[_exact_part(row)].append(row)
    unmatched = []
    for row in got:
        bucket = pool.get(_exact_part(row), [])
        for i, cand in enumerate(bucket):
            if close(row, cand):
                bucket.pop(i)
                break
        else:
            unmatched.append(row)
    left = [r for rows in pool.values() for r in rows]
    return unmatched[:limit], left[:limit]
