"""URL block and allow lists decided by a cascade of Bloom filters.

A plain Bloom filter sometimes reports keys that are not listed. The cascade
removes those errors for a known universe of keys: level 0 encodes the listed
keys, level 1 the unlisted keys that level 0 lets through, level 2 the listed
keys that level 1 lets through, and so on until nothing is left over. For every
key of the universe the answer is exact, and a lookup needs no join.

The universe is every key that any URL of the table can ask for, so the filter
is exact for the table it was built over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.staging import stored

HASHES = 4
BITS_PER_KEY = 6
MAX_LEVELS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    scheme_end = F.locate("://", url)
    rest = F.when(scheme_end > 0, F.substr(url, scheme_end + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Bit positions, shape (HASHES, keys), by double hashing with a fresh mix per level."""
    with np.errstate(over="ignore"):
        a = (h1 ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        a ^= a >> np.uint64(31)
        b = (h2 + np.uint64(level)) * np.uint64(0x94D049BB133111EB)
        b = (b ^ (b >> np.uint64(29))) | np.uint64(1)
        return np.stack([(a + np.uint64(i) * b) >> np.uint64(11) for i in range(HASHES)]) % np.uint64(bits)


@dataclass
class BloomCascade:
    """Bit arrays of all levels, as 64-bit words."""

    levels: list[np.ndarray]

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether each key (two 64-bit hashes) is listed; exact for keys of the universe."""
        listed = np.full(len(h1), len(self.levels) % 2 == 1)
        alive = np.arange(len(h1))
        for i, words in enumerate(self.levels):
            at = _positions(h1[alive], h2[alive], i, len(words) * 64)
            hit = ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)
            listed[alive[~hit]] = i % 2 == 1
            alive = alive[hit]
        return listed


def _level_words(keys: DataFrame, level: int, words: int) -> np.ndarray:
    """Set the bits of all ``keys`` in Spark; the driver gets the finished words only."""

    def bits(batches):
        for pdf in batches:
            at = _positions(pdf.h1.to_numpy().view(np.uint64), pdf.h2.to_numpy().view(np.uint64), level, words * 64).ravel()
            own, first = np.unique(at >> np.uint64(6), return_inverse=True)
            out = np.zeros(len(own), np.uint64)
            np.bitwise_or.at(out, first, np.uint64(1) << (at & np.uint64(63)))
            yield pd.DataFrame({"word": own.view(np.int64), "bits": out.view(np.int64)})

    rows = keys.mapInPandas(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    level_words = np.zeros(words, np.uint64)
    level_words[rows.word.to_numpy()] = rows.bits.to_numpy().view(np.uint64)
    return level_words


def build_cascade(universe: DataFrame, max_bytes: int = 64 << 20) -> BloomCascade:
    """Cascade over ``universe`` (h1 long, h2 long, listed boolean; one row per key).

    Each level only looks at the keys that the level before let through, a few
    hundredths of them. A level over ``max_bytes`` raises ValueError: it would be
    too large to send to every executor, and the list should then be split.
    """
    levels: list[np.ndarray] = []
    rest = universe
    while len(levels) < MAX_LEVELS:
        encodes_listed = len(levels) % 2 == 0
        keys = rest.where(F.col("listed") == F.lit(encodes_listed))
        n = keys.count()
        if n == 0:
            return BloomCascade(levels)
        words = n * BITS_PER_KEY // 64 + 1
        if words * 8 > max_bytes:
            raise ValueError(f"{n} keys need a filter of {words * 8} bytes, more than max_bytes={max_bytes}")
        level = BloomCascade([_level_words(keys, len(levels), words)])
        number = len(levels)

        def passing(batches, level=level, number=number):
            words = level.levels[0]
            for pdf in batches:
                at = _positions(pdf.h1.to_numpy().view(np.uint64), pdf.h2.to_numpy().view(np.uint64), number, len(words) * 64)
                yield pdf[((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)]

        others = rest.where(F.col("listed") != F.lit(encodes_listed)).mapInPandas(passing, universe.schema)
        rest = stored(others.unionByName(keys), "bloom-level")
        levels.append(level.levels[0])
    raise ValueError("keys cannot be told apart: two of them share both hashes")


def _hashed(keys: DataFrame, *more: str) -> DataFrame:
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"), *more)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('block' or 'allow'). A rule
    fits a URL whose host is the rule's or one of its subdomains and whose path
    starts with the rule's; the longest fitting rule decides, and of two verdicts
    for one rule 'block'. A URL that no rule fits is on no list: 'allow', with a
    NULL rule. NULL, empty and malformed URLs have an empty host and path and fit
    no rule. Repeated rows are judged alike; columns of ``pages`` named like the
    new ones are replaced.
    """
    spark = pages.sparkSession
    rules = rules.where("host != '' and path is not null").select(
        F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("chars"), (F.col("verdict") == "allow").alias("allowed"))
    # One row per combination of label count and path length, whatever the number of rules.
    shapes = [tuple(r) for r in rules.select("labels", "chars").distinct().collect()]
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    labels = F.split("host", r"\.")

    def key(shape: Column) -> Column:
        fits = (F.size(labels) >= shape["labels"]) & (F.length("path") >= shape["chars"])
        suffix = F.array_join(F.slice(labels, F.size(labels) - shape["labels"] + 1, shape["labels"]), ".")
        text = F.concat(suffix, F.substring("path", F.lit(1), shape["chars"]))
        return F.when(fits, F.struct((-F.length(text)).alias("order"), text.alias("key")))

    shape_list = F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes])
    keys = F.transform(F.array_sort(F.filter(F.transform(shape_list, key), lambda k: k.isNotNull())), lambda k: k["key"])
    asked = judged.select(F.explode(keys).alias("key")).distinct().withColumns({"listed": F.lit(False), "allowed": F.lit(False)})
    listed = rules.select("key", F.lit(True).alias("listed"), "allowed")
    universe = stored(_hashed(
        asked.unionByName(listed).groupBy("key").agg(
            F.max("listed").alias("listed"), F.min(F.when(F.col("listed"), F.col("allowed"))).alias("allowed")),
        "listed", "allowed"), "url-keys")
    on_list = build_cascade(universe.select("h1", "h2", "listed"))
    is_allowed = build_cascade(universe.where("listed").select("h1", "h2", F.col("allowed").alias("listed")))
    filters = spark.sparkContext.broadcast((on_list, is_allowed))

    @F.pandas_udf("at int, allowed boolean")
    def first_listed(first: pd.Series, second: pd.Series) -> pd.DataFrame:
        """Position of the longest listed key of each URL, and whether it is an allow rule."""
        on_list, is_allowed = filters.value
        sizes = first.str.len().to_numpy(dtype=np.int64)
        h1 = np.concatenate([np.zeros(0, np.int64), *first]).astype(np.int64).view(np.uint64)
        h2 = np.concatenate([np.zeros(0, np.int64), *second]).astype(np.int64).view(np.uint64)
        hit = np.flatnonzero(on_list.contains(h1, h2))
        row = np.repeat(np.arange(len(sizes)), sizes)[hit]
        rows, where = np.unique(row, return_index=True)
        at, allowed = np.zeros(len(sizes), np.int32), np.ones(len(sizes), bool)
        at[rows] = (hit[where] - (np.cumsum(sizes) - sizes)[rows] + 1)
        allowed[rows] = is_allowed.contains(h1[hit[where]], h2[hit[where]])
        return pd.DataFrame({"at": at, "allowed": allowed})

    found = first_listed(F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(F.lit("second"), k)))
    return (judged.withColumn("_found", found)
            .withColumns({"rule": F.when(F.col("_found.at") > 0, F.get(keys, F.col("_found.at") - 1)),
                          "verdict": F.when(F.col("_found.allowed"), "allow").otherwise("block")})
            .drop("_found"))
